-- Page requests too late for every one of their windows.
WITH rows AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT * FROM web_requests)
)
SELECT seq, ip, user_id, ts, method, url FROM rows
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
  AND m IS NOT NULL AND m >= (ms // 5000) * 5000 + 600000 + 61000
