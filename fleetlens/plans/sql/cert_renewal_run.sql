WITH x AS (
WITH d AS (
  SELECT DISTINCT regexp_replace(lower(trim(subject)), '\.$', '') AS domain, host, observed_at, output
  FROM host_probes WHERE probe = 'x509 text'
), p AS (
  SELECT domain, host, observed_at,
         regexp_replace(regexp_extract(output, 'Not After\s*:\s*([A-Z][a-z]{2}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2}\s+\d{4})\s+GMT', 1), '\s+', ' ', 'g') AS txt
  FROM d
)
SELECT domain, host, observed_at, CAST(try_strptime(txt, '%b %d %H:%M:%S %Y') AS TIMESTAMPTZ) AS not_after
FROM p WHERE try_strptime(txt, '%b %d %H:%M:%S %Y') IS NOT NULL
), doms AS (
  SELECT DISTINCT regexp_replace(lower(trim(subject)), '\.$', '') AS domain FROM host_probes WHERE probe = 'x509 text'
), newest AS (
  SELECT domain, arg_max(not_after, (observed_at, not_after)) AS not_after FROM x GROUP BY domain
), s AS (
  SELECT d.domain, n.not_after,
         CAST(trunc((epoch(n.not_after) - epoch(TIMESTAMPTZ '2024-01-31 12:00:00+00')) / 86400) AS BIGINT) AS days_left
  FROM doms d LEFT JOIN newest n ON n.domain = d.domain
)
SELECT domain, not_after, days_left,
       CASE WHEN not_after IS NULL THEN 'missing' WHEN days_left > 7 THEN 'ok' ELSE 'renew' END AS status
FROM s
