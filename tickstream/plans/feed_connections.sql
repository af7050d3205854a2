-- Each connection's life; dark while no connection that opened earlier is live.
WITH lives AS (
  SELECT conn_id, min(received_at) AS opened_at, max(received_at) AS last_at, count(DISTINCT frame_id) AS frames
  FROM feed_frames GROUP BY conn_id
)
SELECT l.conn_id, l.opened_at, l.last_at, l.frames,
       CASE WHEN EXISTS (SELECT 1 FROM lives e WHERE e.opened_at < l.opened_at AND e.last_at >= l.opened_at) THEN 0.0::DOUBLE
            ELSE (epoch_us(l.opened_at) - (SELECT max(epoch_us(f.received_at)) FROM feed_frames f
                                           WHERE f.received_at < l.opened_at)) / 1e6::DOUBLE END AS dark_seconds
FROM lives l
