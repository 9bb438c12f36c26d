WITH e AS (
  SELECT envelope_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM envelopes
), r AS (
  SELECT envelope_id, received_at, json_extract(j, '$.Records') AS recs FROM e
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), x AS (
  SELECT envelope_id, received_at, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos
  FROM r WHERE json_type(recs) = 'ARRAY'
), m AS (
  SELECT DISTINCT envelope_id, received_at, json_extract_string(recs, '$[' || pos || '].Sns.MessageId') AS message_id
  FROM x WHERE json_type(json_extract(recs, '$[' || pos || '].Sns')) = 'OBJECT'
)
SELECT message_id, count(DISTINCT envelope_id) AS deliveries,
       arg_min(envelope_id, (received_at, envelope_id)) AS first_envelope_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM m WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(DISTINCT envelope_id) >= 2
