-- Visitors lost per hour by a one-hash bitmap of 2^29 and of 64 bits.
WITH s AS (
  SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end, user_id,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda h, c: (h * 61 + c) & 536870911) AS slot
  FROM user_actions WHERE behavior = 'pv' AND user_id IS NOT NULL
)
SELECT window_end, count(DISTINCT user_id) AS uv, count(DISTINCT slot) AS uv_bitmap,
       count(DISTINCT slot % 64) AS uv_64, count(DISTINCT user_id) - count(DISTINCT slot) AS lost
FROM s GROUP BY ALL
