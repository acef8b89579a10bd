-- Top five items per sliding hour over the parsed behaviour lines.
WITH typed AS (
  WITH r AS (
    SELECT DISTINCT topic_partition, topic_offset, value, string_split(value, ',') AS f FROM action_records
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
), counts AS (
  SELECT (epoch_ms(ts) // 300000 + i) * 300000 AS window_end, item_id, count(*) AS cnt
  FROM typed, range(1, 13) g(i)
  WHERE behavior = 'pv'
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
FROM counts
QUALIFY row_num <= 5
