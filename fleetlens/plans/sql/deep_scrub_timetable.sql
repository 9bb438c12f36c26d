WITH RECURSIVE pgs AS (SELECT d.cluster_id, t[1] AS pg_id, t[12] AS state,
         CASE WHEN regexp_full_match(coalesce(t[7], ''), '\d{1,15}') THEN CAST(t[7] AS BIGINT) ELSE 0 END AS bytes,
         CASE WHEN regexp_full_match(coalesce(t[25] || ' ' || t[26], ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN CAST(try_strptime(split_part(t[25] || ' ' || t[26], '.', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END AS last_deep_scrub
  FROM (SELECT cluster_id, captured_at, body, regexp_split_to_array(trim(body, E' \t\r\n'), '\s+') AS t
        FROM cluster_outputs WHERE command = 'pg dump pgs') d
  JOIN (SELECT cluster_id, max(captured_at) AS m FROM cluster_outputs WHERE command = 'pg dump pgs' GROUP BY cluster_id) l
    ON l.cluster_id = d.cluster_id AND l.m = d.captured_at
  WHERE regexp_matches(d.body, '^\d+\.[a-z0-9]+\s')), ranked AS (
  SELECT cluster_id, pg_id, bytes // 100000000 + 1 AS seconds,
         row_number() OVER (PARTITION BY cluster_id ORDER BY last_deep_scrub ASC NULLS FIRST, pg_id, bytes) AS turn
  FROM (SELECT DISTINCT cluster_id, pg_id, last_deep_scrub, bytes FROM pgs WHERE state = 'active+clean')
), slots(cluster_id, pg_id, turn, starts, ends, other) AS (
  SELECT cluster_id, pg_id, turn, 0::BIGINT, seconds, 0::BIGINT FROM ranked WHERE turn = 1
  UNION ALL
  SELECT r.cluster_id, r.pg_id, r.turn, least(s.ends, s.other), least(s.ends, s.other) + r.seconds, greatest(s.ends, s.other)
  FROM slots s JOIN ranked r ON r.cluster_id = s.cluster_id AND r.turn = s.turn + 1
)
SELECT cluster_id, pg_id, CAST(turn AS INTEGER) AS turn, TIMESTAMPTZ '2024-02-01 01:00:00+00' + to_seconds(starts) AS starts_at,
       TIMESTAMPTZ '2024-02-01 01:00:00+00' + to_seconds(ends) AS ends_at
FROM slots
