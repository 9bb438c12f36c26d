WITH pgs AS (
  SELECT d.cluster_id, t[1] AS pg_id, t[12] AS state,
           CASE WHEN regexp_full_match(coalesce(t[25] || ' ' || t[26], ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                THEN CAST(try_strptime(split_part(t[25] || ' ' || t[26], '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
    FROM (SELECT cluster_id, captured_at, body, regexp_split_to_array(trim(body, E' \t\r\n'), '\s+') AS t
          FROM cluster_outputs WHERE command = 'pg dump pgs') d
    JOIN (SELECT cluster_id, max(captured_at) AS m FROM cluster_outputs WHERE command = 'pg dump pgs' GROUP BY cluster_id) l
      ON l.cluster_id = d.cluster_id AND l.m = d.captured_at
    WHERE regexp_matches(d.body, '^\d+\.[a-z0-9]+\s')
)
SELECT cluster_id, split_part(pg_id, '.', 1) AS pool, count(*) AS pgs,
       count(*) FILTER (WHERE last_deep_scrub IS NULL) AS never_or_unreadable,
       count(*) FILTER (WHERE last_deep_scrub < TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 7 DAY) AS overdue,
       min(last_deep_scrub) AS oldest_deep_scrub,
       round(count(*) FILTER (WHERE last_deep_scrub < TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 7 DAY) * 100.0 / count(*), 1) AS overdue_pct
FROM pgs GROUP BY ALL
