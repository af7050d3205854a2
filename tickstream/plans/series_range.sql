-- Keyed trades of the valid watchlist symbols from 2026-03-03 (inclusive)
-- to 2026-03-05 (exclusive), by symbol then time.
WITH o AS (
  SELECT query,
         bool_or(NOT ok) AS failed,
         bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
), valid AS (
  SELECT DISTINCT w.symbol FROM watchlist w JOIN o ON w.symbol = o.query
  WHERE NOT o.failed AND o.matched
), keyed AS (
  SELECT symbol, price, "timestamp", volume, trading_condition
  FROM stored_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
)
SELECT k.* FROM keyed k JOIN valid v USING (symbol)
WHERE k."timestamp" >= TIMESTAMP '2026-03-03 00:00:00' AND k."timestamp" < TIMESTAMP '2026-03-05 00:00:00'
ORDER BY symbol, "timestamp"
