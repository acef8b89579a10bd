-- Views per hour.
SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end, count(*) AS pv
FROM (SELECT DISTINCT * FROM user_actions WHERE behavior = 'pv')
GROUP BY ALL
