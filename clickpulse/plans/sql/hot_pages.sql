-- Top three pages per window under the disorder and lateness rules.
WITH rows AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT * FROM web_requests)
), counts AS (
  SELECT (ms // 5000 + i) * 5000 AS window_end, url, count(*) AS cnt
  FROM rows, range(1, 121) g(i)
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
    AND (m IS NULL OR m < (ms // 5000 + i) * 5000 + 61000)
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS row_num, url, cnt
FROM counts
QUALIFY row_num <= 3
