WITH requests AS (SELECT DISTINCT seq, ip, ts FROM web_requests),
rates AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS within
  FROM requests
)
SELECT ip, count(*) AS requests, max(within) AS peak, arg_max(ts, (within, -epoch_us(ts))) AS peak_start
FROM rates
GROUP BY ip
