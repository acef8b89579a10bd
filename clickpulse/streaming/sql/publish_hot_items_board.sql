-- One leaderboard text per window over the behaviour rows parsed from the topic records.
WITH r AS (
  SELECT DISTINCT topic_partition, topic_offset, value, string_split(value, ',') AS f FROM action_records
), p AS (
  SELECT f[4] AS behavior, TRY_CAST(trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item_id,
         TRY_CAST(trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS secs
  FROM r
  WHERE value IS NOT NULL AND len(f) >= 5
    AND len(list_filter([f[1], f[2], f[3], f[5]], lambda x: NOT regexp_full_match(x, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*'))) = 0
    AND TRY_CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) IS NOT NULL
), counts AS (
  SELECT (secs * 1000 // 300000 + i) * 300000 AS window_end, item_id, count(*) AS cnt
  FROM p, range(1, 13) g(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND secs BETWEEN 946684800 AND 4102444799
  GROUP BY ALL
), board AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
  FROM counts
  QUALIFY row_num <= 5
)
SELECT 'hot-items-board' AS topic, CAST(window_end AS VARCHAR) AS key,
       'Window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No ' || row_num || ': item ' || item_id || ' views ' || cnt, chr(10) ORDER BY row_num) AS value
FROM board
GROUP BY window_end
