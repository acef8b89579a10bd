-- Rejected access-log lines with the reason.
WITH l AS (
  SELECT DISTINCT seq, server, value, string_split(value, ' ') AS f FROM access_lines
), t AS (
  SELECT *, regexp_extract(f[4], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                           ['d', 'mo', 'y', 'h', 'mi', 's']) AS g
  FROM l
), p AS (
  SELECT *, CASE WHEN g.d <> '' AND CAST(g.h AS INT) < 24 AND CAST(g.mi AS INT) < 60 AND CAST(g.s AS INT) < 60 THEN
      TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN len(g.y) = 2 THEN 2000 + CAST(g.y AS INT) ELSE CAST(g.y AS INT) END,
                      CAST(g.mo AS INT), CAST(g.d AS INT)) AS DATE) END AS day
  FROM t
)
SELECT seq, server, value, CASE WHEN len(f) < 7 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM p WHERE len(f) < 7 OR day IS NULL
