WITH lines AS (
  SELECT host, subject AS volume, observed_at, max(output) AS line
  FROM host_probes WHERE probe = 'dmsetup status' GROUP BY host, subject, observed_at
), tok AS (
  SELECT host, volume, observed_at, line,
         CASE WHEN line IS NULL THEN [] ELSE regexp_split_to_array(trim(line, E' \t\r\n'), '\s+') END AS t
  FROM lines
), num AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(t[4], ''), '\d+') THEN CAST(t[4] AS BIGINT) END AS metadata_block_size,
    CASE WHEN regexp_full_match(coalesce(t[5], ''), '\d+/\d+') THEN CAST(split_part(t[5], '/', 1) AS BIGINT) END AS metadata_used,
    CASE WHEN regexp_full_match(coalesce(t[5], ''), '\d+/\d+') THEN CAST(split_part(t[5], '/', 2) AS BIGINT) END AS metadata_total,
    CASE WHEN regexp_full_match(coalesce(t[6], ''), '\d+') THEN CAST(t[6] AS BIGINT) END AS cache_block_size,
    CASE WHEN regexp_full_match(coalesce(t[7], ''), '\d+/\d+') THEN CAST(split_part(t[7], '/', 1) AS BIGINT) END AS cache_used,
    CASE WHEN regexp_full_match(coalesce(t[7], ''), '\d+/\d+') THEN CAST(split_part(t[7], '/', 2) AS BIGINT) END AS cache_total,
    CASE WHEN regexp_full_match(coalesce(t[8], ''), '\d+') THEN CAST(t[8] AS BIGINT) END AS read_hits,
    CASE WHEN regexp_full_match(coalesce(t[9], ''), '\d+') THEN CAST(t[9] AS BIGINT) END AS read_misses,
    CASE WHEN regexp_full_match(coalesce(t[10], ''), '\d+') THEN CAST(t[10] AS BIGINT) END AS write_hits,
    CASE WHEN regexp_full_match(coalesce(t[11], ''), '\d+') THEN CAST(t[11] AS BIGINT) END AS write_misses,
    CASE WHEN regexp_full_match(coalesce(t[12], ''), '\d+') THEN CAST(t[12] AS BIGINT) END AS demotions,
    CASE WHEN regexp_full_match(coalesce(t[13], ''), '\d+') THEN CAST(t[13] AS BIGINT) END AS promotions,
    CASE WHEN regexp_full_match(coalesce(t[14], ''), '\d+') THEN CAST(t[14] AS BIGINT) END AS dirty
  FROM tok
), parsed AS (
  SELECT *, (line IS NOT NULL AND coalesce(t[3] = 'cache', false)
             AND metadata_block_size IS NOT NULL AND metadata_used IS NOT NULL AND metadata_total IS NOT NULL
             AND cache_block_size IS NOT NULL AND cache_used IS NOT NULL AND cache_total IS NOT NULL
             AND read_hits IS NOT NULL AND read_misses IS NOT NULL AND write_hits IS NOT NULL
             AND write_misses IS NOT NULL AND demotions IS NOT NULL AND promotions IS NOT NULL AND dirty IS NOT NULL) AS parse_ok
  FROM num
), feats AS (
  SELECT host, volume, observed_at, parse_ok, cache_used, cache_total, metadata_used, metadata_total,
         read_hits, read_misses, write_hits, write_misses, demotions, promotions, dirty,
         CASE WHEN parse_ok AND regexp_full_match(coalesce(t[15], ''), '\d+') AND CAST(t[15] AS INTEGER) > 0
              THEN t[16:15 + CAST(t[15] AS INTEGER)] ELSE [] END AS features
  FROM parsed
)
SELECT host, volume, observed_at,
  CASE WHEN parse_ok AND (cache_total) <> 0 THEN CAST(CAST((CAST(cache_used AS HUGEINT) * 1000) // (cache_total) AS DECIMAL(20,0)) / 10 AS DECIMAL(4,1)) END AS cache_pct,
  CASE WHEN parse_ok AND (metadata_total) <> 0 THEN CAST(CAST((CAST(metadata_used AS HUGEINT) * 1000) // (metadata_total) AS DECIMAL(20,0)) / 10 AS DECIMAL(4,1)) END AS metadata_pct,
  CASE WHEN parse_ok AND (read_hits + read_misses) <> 0 THEN CAST(CAST((CAST(read_hits AS HUGEINT) * 1000) // (read_hits + read_misses) AS DECIMAL(20,0)) / 10 AS DECIMAL(4,1)) END AS read_hit_pct,
  CASE WHEN parse_ok AND (write_hits + write_misses) <> 0 THEN CAST(CAST((CAST(write_hits AS HUGEINT) * 1000) // (write_hits + write_misses) AS DECIMAL(20,0)) / 10 AS DECIMAL(4,1)) END AS write_hit_pct,
  CASE WHEN parse_ok THEN demotions END AS demotions, CASE WHEN parse_ok THEN promotions END AS promotions,
  CASE WHEN parse_ok THEN dirty END AS dirty,
  CASE WHEN parse_ok THEN array_to_string(features, ' ') END AS features
FROM feats
