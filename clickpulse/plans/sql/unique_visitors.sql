-- Distinct visitors per hour.
SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end, count(DISTINCT user_id) AS uv
FROM user_actions WHERE behavior = 'pv' AND user_id IS NOT NULL
GROUP BY ALL
