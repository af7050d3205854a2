-- Keyed table as it stood after the middle micro-batch, halfway between the
-- first and last batch ids.
WITH cut AS (SELECT (min(batch_id) + max(batch_id)) // 2 AS n FROM stored_trades)
SELECT symbol, price, "timestamp", volume, trading_condition
FROM stored_trades, cut
WHERE batch_id <= cut.n
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
