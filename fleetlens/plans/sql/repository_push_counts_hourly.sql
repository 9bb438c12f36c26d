WITH e AS (
  SELECT envelope_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM envelopes
), r AS (
  SELECT envelope_id, json_extract(j, '$.Records') AS recs FROM e WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), x AS (
  SELECT envelope_id, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos FROM r WHERE json_type(recs) = 'ARRAY'
), s AS (
  SELECT envelope_id, json_extract(recs, '$[' || pos || '].Sns') AS sns FROM x
), n AS (
  SELECT envelope_id, json_extract_string(sns, '$.Message') AS message,
         CAST(try_strptime(json_extract_string(sns, '$.Timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS sent_at
  FROM s WHERE json_type(sns) = 'OBJECT'
)
SELECT CASE WHEN json_valid(message) THEN json_extract_string(message, '$.repository') END AS repository,
       date_trunc('hour', sent_at) AS hour_start, count(*) AS records, count(DISTINCT envelope_id) AS envelopes
FROM n WHERE sent_at IS NOT NULL
GROUP BY ALL
