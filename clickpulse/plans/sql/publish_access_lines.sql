-- Each distinct access-log line, keyed by its arrival order.
SELECT 'access-log' AS topic, CAST(seq AS VARCHAR) AS key, value
FROM (SELECT DISTINCT seq, value FROM access_lines)
