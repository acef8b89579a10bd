-- For each page request, how many of its 120 windows were open on arrival.
WITH rows AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT * FROM web_requests)
)
SELECT seq, count(*) FILTER (WHERE m IS NULL OR m < (ms // 5000 + i) * 5000 + 61000) AS open_windows
FROM rows, range(1, 121) g(i)
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
GROUP BY seq
