-- Top five items per one-hour window sliding every five minutes.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_ms(ts) AS ms FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL
), counts AS (
  SELECT (ms // 300000 + i) * 300000 AS window_end, item_id, count(*) AS cnt
  FROM views, range(1, 13) g(i)
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
FROM counts
QUALIFY row_num <= 5
