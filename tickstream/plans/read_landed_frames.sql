-- Every landed row exactly as stored, repeats included.
SELECT frame_id, conn_id, received_at, raw
FROM feed_frames
