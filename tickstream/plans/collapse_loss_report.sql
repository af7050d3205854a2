-- Trades and volume the keyed upsert discards, per symbol.
WITH trades AS (
  SELECT DISTINCT symbol, price, "timestamp", volume, trading_condition, frame_id, pos
  FROM stored_trades
), kept AS (
  SELECT * FROM trades
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
), t AS (
  SELECT symbol, count(*) AS trades, sum(volume::DOUBLE) AS volume_in FROM trades GROUP BY symbol
), k AS (
  SELECT symbol, count(*) AS kept, sum(volume::DOUBLE) AS volume_kept FROM kept GROUP BY symbol
)
SELECT t.symbol, t.trades, k.kept, t.trades - k.kept AS overwritten, t.volume_in, k.volume_kept
FROM t JOIN k USING (symbol)
