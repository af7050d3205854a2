-- Keyed view of the appended trade table: per (symbol, timestamp) the row
-- with the greatest (frame_id, pos) supplies every value.
SELECT symbol, price, "timestamp", volume, trading_condition
FROM stored_trades
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
