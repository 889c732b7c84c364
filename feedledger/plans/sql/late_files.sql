-- Files that landed after a file of their feed that was polled later.
WITH w AS (
  SELECT file_id, feed_id, poll_timestamp,
         max(poll_timestamp) OVER (PARTITION BY feed_id ORDER BY landed_at, file_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_poll
  FROM feed_files)
SELECT file_id, feed_id, poll_timestamp, max_earlier_poll, max_earlier_poll - poll_timestamp AS lag_seconds
FROM w WHERE poll_timestamp < max_earlier_poll
