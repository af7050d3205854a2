-- Stored trades of valid watchlist symbols, one row per (frame_id, pos).
WITH o AS (
  SELECT query,
         bool_or(NOT ok) AS failed,
         bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
), valid AS (
  SELECT DISTINCT w.symbol FROM watchlist w JOIN o ON w.symbol = o.query
  WHERE NOT o.failed AND o.matched
)
SELECT DISTINCT s.symbol, s.price, s."timestamp", s.volume, s.trading_condition, s.batch_id, s.frame_id, s.pos
FROM stored_trades s JOIN valid v ON s.symbol = v.symbol
