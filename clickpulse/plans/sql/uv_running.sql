-- Running count of occupied slots per hour, in arrival order.
WITH s AS (
  SELECT (epoch_ms(ts) // 3600000 + 1) * 3600000 AS window_end, seq,
         list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                     lambda h, c: (h * 61 + c) & 536870911) AS slot
  FROM user_actions WHERE behavior = 'pv' AND user_id IS NOT NULL
), firsts AS (
  SELECT window_end, slot, min(seq) AS seq FROM s GROUP BY ALL
)
SELECT window_end, slot, seq, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS uv FROM firsts
