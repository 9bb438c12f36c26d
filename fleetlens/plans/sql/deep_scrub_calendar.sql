WITH snaps AS (
  SELECT cluster_id, observed_at, command, body,
         regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 1) AS c, regexp_extract_all(txt, '(?:^|\s)(\d+)\s+([a-z_]+(?:\+[a-z_]+)*)(?:[,;\r\n]|$)', 2) AS st
  FROM (SELECT cluster_id, captured_at AS observed_at, command, body,
         CASE WHEN position('pgs:' IN body) > 0 THEN substr(body, position('pgs:' IN body) + 4) ELSE '' END AS txt
  FROM cluster_outputs WHERE command IN ('status', 'pg stat'))
), best AS (
  SELECT cluster_id, arg_max(list_zip(c, st), (observed_at, command = 'status', body)) AS z
  FROM snaps WHERE len(st) > 0 GROUP BY cluster_id
), clean AS (
  SELECT cluster_id, coalesce(list_sum(list_transform(list_filter(z, lambda p: p[2] = 'active+clean'), lambda p: CAST(p[1] AS BIGINT))), 0) AS clean_count
  FROM best
), pgs AS (SELECT d.cluster_id, t[1] AS pg_id, t[12] AS state,
         CASE WHEN regexp_full_match(coalesce(t[25] || ' ' || t[26], ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(t[25] || ' ' || t[26], '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM (SELECT cluster_id, captured_at, body, regexp_split_to_array(trim(body, E' \t\r\n'), '\s+') AS t
        FROM cluster_outputs WHERE command = 'pg dump pgs') d
  JOIN (SELECT cluster_id, max(captured_at) AS m FROM cluster_outputs WHERE command = 'pg dump pgs' GROUP BY cluster_id) l
    ON l.cluster_id = d.cluster_id AND l.m = d.captured_at
  WHERE regexp_matches(d.body, '^\d+\.[a-z0-9]+\s')), ranked AS (
  SELECT cluster_id, pg_id, last_deep_scrub,
         row_number() OVER (PARTITION BY cluster_id ORDER BY last_deep_scrub ASC NULLS FIRST, pg_id) AS turn
  FROM (SELECT DISTINCT cluster_id, pg_id, last_deep_scrub FROM pgs WHERE state = 'active+clean')
), nights AS (
  SELECT TIMESTAMPTZ '2024-02-01 01:00:00+00' + to_days(CAST(n AS INTEGER)) AS run_at
  FROM range((SELECT max(turn) FROM ranked)) t(n)
), runs AS (
  SELECT k.cluster_id, run_at,
         sum(coalesce(clean_count, 0) // CASE WHEN dayofweek(run_at) IN (0, 1) THEN 4 ELSE 10 END + 1)
           OVER (PARTITION BY k.cluster_id ORDER BY run_at) AS taken
  FROM (SELECT DISTINCT cluster_id FROM ranked) k LEFT JOIN clean USING (cluster_id), nights
)
SELECT r.cluster_id, r.pg_id, r.last_deep_scrub, CAST(r.turn AS INTEGER) AS turn, min(n.run_at) AS run_at,
       CAST((epoch_us(min(n.run_at)) - epoch_us(r.last_deep_scrub)) // 86400000000 AS INTEGER) AS age_days
FROM ranked r JOIN runs n ON n.cluster_id = r.cluster_id AND n.taken >= r.turn
GROUP BY r.cluster_id, r.pg_id, r.last_deep_scrub, r.turn
