-- Occupied 2^29-bit visitor slots per hour.
SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end,
       count(DISTINCT list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                                  lambda h, c: (h * 61 + c) & 536870911)) AS uv
FROM user_actions WHERE behavior = 'pv' AND user_id IS NOT NULL
GROUP BY ALL
