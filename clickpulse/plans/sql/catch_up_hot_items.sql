-- Top five items of every sliding hour that holds a view beyond its partition's committed offset.
WITH c AS (
  SELECT topic_partition, next_offset FROM committed_offsets WHERE consumer_group = 'hot-items-board'
), r AS (
  SELECT DISTINCT a.topic_partition, a.topic_offset, a.value, string_split(a.value, ',') AS f,
    c.next_offset IS NULL OR a.topic_offset >= c.next_offset AS pending
  FROM action_records a LEFT JOIN c ON a.topic_partition = c.topic_partition
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END AS category_id,
    CASE WHEN regexp_full_match(f[5], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') THEN TRY_CAST(trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS secs
  FROM r
), counts AS (
  SELECT (secs // 300 + i) * 300000 AS window_end, item_id, count(*) AS cnt, bool_or(pending) AS pending
  FROM p, range(1, 13) g(i)
  WHERE value IS NOT NULL AND len(f) >= 5 AND user_id IS NOT NULL AND category_id IS NOT NULL
    AND secs BETWEEN 946684800 AND 4102444799 AND f[4] = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), touched AS (
  SELECT window_end, item_id, cnt FROM counts
  WHERE window_end IN (SELECT window_end FROM counts WHERE pending)
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
FROM touched
QUALIFY row_num <= 5
