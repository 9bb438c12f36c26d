WITH rows AS (SELECT DISTINCT computer_id, update_id, state, changed_at FROM install_states),
span AS (SELECT min(changed_at) AS first, max(changed_at) AS last FROM rows),
installs AS (
  SELECT computer_id, update_id, min(changed_at) AS t FROM rows WHERE state = 4 GROUP BY ALL
), counted AS (
  SELECT i.*, (SELECT count(*) FROM rows f WHERE f.computer_id = i.computer_id AND f.update_id <> i.update_id AND f.state = 5
                 AND f.changed_at >= i.t - INTERVAL 168 HOUR AND f.changed_at < i.t) AS before,
         (SELECT count(*) FROM rows f WHERE f.computer_id = i.computer_id AND f.update_id <> i.update_id AND f.state = 5
                 AND f.changed_at > i.t AND f.changed_at <= i.t + INTERVAL 168 HOUR) AS after
  FROM installs i, span WHERE i.t - INTERVAL 168 HOUR >= first AND i.t + INTERVAL 168 HOUR <= last
)
SELECT update_id, any_value(title) AS title, count(*) AS installs, CAST(sum(before) AS BIGINT) AS failures_before,
       CAST(sum(after) AS BIGINT) AS failures_after, sum(after) / nullif(sum(before), 0) AS change
FROM counted LEFT JOIN updates USING (update_id) GROUP BY update_id
