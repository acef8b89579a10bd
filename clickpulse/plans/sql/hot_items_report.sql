-- Printable hot-items leaderboard per window.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_ms(ts) AS ms FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL
), counts AS (
  SELECT (ms // 300000 + i) * 300000 AS window_end, item_id, count(*) AS cnt
  FROM views, range(1, 13) g(i)
  GROUP BY ALL
), board AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
  FROM counts
  QUALIFY row_num <= 5
)
SELECT window_end,
       'Window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No ' || row_num || ': item ' || item_id || ' views ' || cnt, chr(10) ORDER BY row_num) AS report
FROM board
GROUP BY window_end
