-- Views per hour that arrived after a row at or past the hour's end plus the waiting time.
WITH arrived AS (
    SELECT DISTINCT seq, behavior, epoch_ms(ts) AS ms FROM user_actions
),
ordered AS (
    SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM arrived
),
views AS (
    SELECT (ms // 3600000 + 1) * 3600000 AS window_end, latest FROM ordered WHERE behavior = 'pv'
)
SELECT window_end, wait_seconds::BIGINT AS wait_seconds, count(*) AS pv,
       count(*) FILTER (WHERE latest >= window_end + wait_seconds * 1000) AS lost
FROM views, (SELECT unnest([0, 61, 3600, 90000]) AS wait_seconds)
GROUP BY window_end, wait_seconds
