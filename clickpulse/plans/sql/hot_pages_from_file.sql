-- Top three pages per window over access-log lines read in order, under the lateness rules.
WITH typed AS (
  WITH l AS (
    SELECT DISTINCT seq, server, value, string_split(value, ' ') AS f FROM access_lines
  ), t AS (
    SELECT *, regexp_extract(f[4], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                             ['d', 'mo', 'y', 'h', 'mi', 's']) AS g
    FROM l WHERE len(f) >= 7
  ), p AS (
    SELECT *, CASE WHEN g.d <> '' AND CAST(g.h AS INT) < 24 AND CAST(g.mi AS INT) < 60 AND CAST(g.s AS INT) < 60 THEN
        TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN len(g.y) = 2 THEN 2000 + CAST(g.y AS INT) ELSE CAST(g.y AS INT) END,
                        CAST(g.mo AS INT), CAST(g.d AS INT)) AS DATE) END AS day
    FROM t
  )
  SELECT seq, f[1] AS ip, f[2] AS user_id,
         CAST(day AS TIMESTAMP) + to_seconds(CAST(g.h AS INT) * 3600 + CAST(g.mi AS INT) * 60 + CAST(g.s AS INT)) AS ts,
         f[6] AS method, f[7] AS url
  FROM p WHERE day IS NOT NULL
), rows AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM typed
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
