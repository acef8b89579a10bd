-- Page views, exact visitors and bitmap visitors per hour.
WITH v AS (
  SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end, user_id,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda h, c: (h * 61 + c) & 536870911) AS slot
  FROM (SELECT DISTINCT * FROM user_actions WHERE behavior = 'pv')
)
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv, count(DISTINCT slot) AS uv_bitmap
FROM v GROUP BY ALL
