-- Requests per page in each ten-minute window sliding every five seconds.
WITH r AS (
  SELECT DISTINCT seq, url, epoch_ms(ts) AS ms FROM web_requests
  WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
)
SELECT (ms // 5000 + i) * 5000 AS window_end, url, count(*) AS cnt
FROM r, range(1, 121) g(i)
GROUP BY ALL
