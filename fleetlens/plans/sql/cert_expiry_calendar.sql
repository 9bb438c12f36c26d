WITH e AS (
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
), newest AS (
  SELECT domain, arg_max(not_after, (observed_at, not_after)) AS not_after FROM e GROUP BY domain
)
SELECT CAST(date_trunc('week', CAST(not_after AS DATE)) AS DATE) AS week_start, count(*) AS domains,
       count(*) FILTER (WHERE not_after < TIMESTAMPTZ '2024-01-31 12:00:00+00') AS expired,
       min(not_after) AS first_not_after, max(not_after) AS last_not_after
FROM newest GROUP BY ALL
