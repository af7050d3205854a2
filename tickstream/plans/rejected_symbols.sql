-- Watchlist symbols that are not valid, with the reason.
WITH w AS (SELECT DISTINCT symbol FROM watchlist),
o AS (
  SELECT query,
         bool_or(NOT ok) AS failed,
         bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
)
SELECT w.symbol,
       CASE WHEN coalesce(o.failed, false) THEN 'lookup_failed' ELSE 'no_exact_match' END AS reason
FROM w LEFT JOIN o ON w.symbol = o.query
WHERE coalesce(o.failed, false) OR NOT coalesce(o.matched, false)
