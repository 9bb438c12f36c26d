WITH lines AS (
  SELECT server_id, started_at,
         list_filter(list_transform(regexp_split_to_array(error_text, '\r\n|\r|\n'), lambda l: array_to_string(list_transform(
           list_filter(regexp_split_to_array(l, '\s+'), lambda w: w <> ''),
           lambda w: CASE WHEN regexp_matches(regexp_replace(w, '[.,:;]$', ''), '[/\\]') THEN '<path>'
                          WHEN regexp_full_match(regexp_replace(w, '[.,:;]$', ''), '[A-Za-z0-9-]+(\.[A-Za-z0-9-]+){2,}(:[0-9]+)?') THEN '<host>'
                          ELSE regexp_replace(regexp_replace(w, '[.,:;]$', ''), '[0-9]+', '#', 'g') END || regexp_extract(w, '[.,:;]$')), ' ')),
           lambda l: l <> '') AS t
  FROM (SELECT DISTINCT * FROM sync_history WHERE result = 'Failed')
)
SELECT nullif(array_to_string(list_filter(t, lambda l, i: i = 1 OR l <> t[i - 1]), chr(10)), '') AS template,
       count(*) AS failures, count(DISTINCT server_id) AS servers, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM lines GROUP BY 1
