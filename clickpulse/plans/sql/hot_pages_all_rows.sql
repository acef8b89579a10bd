-- Top three pages per ten-minute window, every request counted.
WITH r AS (
  SELECT DISTINCT seq, url, epoch_ms(ts) AS ms FROM web_requests
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
), counts AS (
  SELECT (ms // 5000 + i) * 5000 AS window_end, url, count(*) AS cnt
  FROM r, range(1, 121) g(i)
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS row_num, url, cnt
FROM counts
QUALIFY row_num <= 3
