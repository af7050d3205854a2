-- Each distinct watchlist symbol: NULL if a lookup for it failed, else true
-- when a result equals it exactly, else false.
WITH w AS (SELECT DISTINCT symbol FROM watchlist),
o AS (
  SELECT query,
         bool_or(NOT ok) AS failed,
         bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
)
SELECT w.symbol,
       CASE WHEN coalesce(o.failed, false) THEN NULL
            WHEN coalesce(o.matched, false) THEN true
            ELSE false END AS valid
FROM w LEFT JOIN o ON w.symbol = o.query
