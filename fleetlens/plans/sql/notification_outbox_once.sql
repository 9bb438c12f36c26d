WITH e AS (
  SELECT envelope_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM envelopes
), r AS (
  SELECT envelope_id, received_at, json_extract(j, '$.Records') AS recs FROM e WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), x AS (
  SELECT envelope_id, received_at, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS pos
  FROM r WHERE json_type(recs) = 'ARRAY'
), s AS (
  SELECT envelope_id, received_at, pos, json_extract(recs, '$[' || pos || '].Sns') AS sns FROM x
), n AS (
  SELECT envelope_id, received_at, CAST(pos AS INTEGER) AS pos,
         json_extract_string(sns, '$.Subject') AS subject, json_extract_string(sns, '$.Timestamp') AS sent_text,
         json_extract_string(sns, '$.Message') AS message, json_extract_string(sns, '$.MessageId') AS message_id
  FROM s WHERE json_type(sns) = 'OBJECT'
), firsts AS (
  SELECT message_id, arg_min(envelope_id, (received_at, envelope_id)) AS first_env FROM n
  WHERE message_id IS NOT NULL GROUP BY message_id
)
SELECT envelope_id, pos,
       json_object('username', 'Repository Event',
                   'text', '*' || concat_ws(' ', subject, sent_text) || '*',
                   'attachments', json_array(json_object('color', 'good', 'text', message))) AS payload
FROM n
WHERE message_id IS NULL OR envelope_id = (SELECT first_env FROM firsts f WHERE f.message_id = n.message_id)
