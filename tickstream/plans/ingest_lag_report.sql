-- Lag of each landed record behind its record time, by partition and batch.
WITH l AS (SELECT DISTINCT topic, "partition", "offset", batch_id, landed_at FROM landed_records),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
lags AS (SELECT l.*, epoch_us(landed_at) - epoch_us("timestamp") AS lag FROM l JOIN r USING (topic, "partition", "offset"))
SELECT topic, "partition", batch_id, max(landed_at) AS landed_at, count(*) AS records,
       min(lag) / 1e6::DOUBLE AS shortest_lag, avg(lag) / 1e6::DOUBLE AS mean_lag, max(lag) / 1e6::DOUBLE AS longest_lag
FROM lags GROUP BY topic, "partition", batch_id
