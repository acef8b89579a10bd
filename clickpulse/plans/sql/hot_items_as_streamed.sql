-- Hot items when a view counts only in windows still open at its arrival.
WITH rows AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT * FROM user_actions)
), counts AS (
  SELECT (ms // 300000 + i) * 300000 AS window_end, item_id, count(*) AS cnt
  FROM rows, range(1, 13) g(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND (m IS NULL OR m < (ms // 300000 + i) * 300000)
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num, item_id, cnt
FROM counts
QUALIFY row_num <= 5
