-- GET requests for non-static URLs, once per seq.
SELECT DISTINCT * FROM web_requests
WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.png') OR suffix(url, '.ico'))
