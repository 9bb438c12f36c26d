WITH e AS (
  SELECT envelope_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM envelopes
), r AS (
  SELECT envelope_id, json_extract(j, '$.Records') AS recs FROM e
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), x AS (
  SELECT envelope_id, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos
  FROM r WHERE json_type(recs) = 'ARRAY'
), s AS (
  SELECT envelope_id, pos, json_extract(recs, '$[' || pos || '].Sns') AS sns FROM x
)
SELECT envelope_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(sns, '$.Subject') AS subject,
       CAST(try_strptime(json_extract_string(sns, '$.Timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS sent_at,
       json_extract_string(sns, '$.Timestamp') AS sent_text,
       json_extract_string(sns, '$.Message') AS message
FROM s WHERE json_type(sns) = 'OBJECT'
