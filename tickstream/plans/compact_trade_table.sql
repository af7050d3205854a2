-- One row per key with the winning row's values and arrival columns.
SELECT symbol, price, "timestamp", volume, trading_condition, batch_id, frame_id, pos
FROM stored_trades
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
