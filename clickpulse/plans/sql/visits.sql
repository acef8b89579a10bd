-- A view opens a visit if the user's view before it is more than half an hour older.
WITH views AS (SELECT DISTINCT seq, user_id, item_id, ts FROM user_actions WHERE behavior = 'pv' AND user_id IS NOT NULL),
marked AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS before FROM views),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
  FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views, count(DISTINCT item_id) AS items
FROM numbered
GROUP BY user_id, visit
