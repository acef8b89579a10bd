-- Typed behaviour rows of records beyond each partition's committed offset.
WITH c AS (
  SELECT topic_partition, next_offset FROM committed_offsets WHERE consumer_group = 'hot-items-board'
), r AS (
  SELECT DISTINCT a.topic_partition, a.topic_offset, a.value, string_split(a.value, ',') AS f
  FROM action_records a LEFT JOIN c ON a.topic_partition = c.topic_partition
  WHERE c.next_offset IS NULL OR a.topic_offset >= c.next_offset
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS category_id,
    f[4] AS behavior,
    CASE WHEN regexp_full_match(f[5], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS secs
  FROM r
)
SELECT topic_partition, topic_offset, user_id, item_id, category_id, behavior, to_timestamp(secs) AS ts
FROM p
WHERE value IS NOT NULL AND len(f) >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND category_id IS NOT NULL AND secs BETWEEN 946684800 AND 4102444799
