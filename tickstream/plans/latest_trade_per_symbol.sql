-- Per symbol, the keyed row with the greatest trade time.
WITH keyed AS (
  SELECT symbol, price, "timestamp", volume, trading_condition
  FROM stored_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1
