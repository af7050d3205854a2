-- Every list's symbols with validity, last trade, earlier close and day volume.
WITH o AS (
  SELECT query, bool_or(NOT ok) AS failed, bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
),
k AS (
  SELECT symbol, price, "timestamp" AS ts, volume FROM stored_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
),
n AS (SELECT symbol, max(ts) AS last_time, date_trunc('day', max(ts)) AS day FROM k GROUP BY symbol),
q AS (
  SELECT n.symbol, n.last_time, arg_max(k.price, k.ts) AS last_price,
         arg_max(k.price, k.ts) FILTER (WHERE k.ts < n.day) AS previous_close,
         sum(k.volume::DOUBLE) FILTER (WHERE k.ts >= n.day) AS day_volume
  FROM n JOIN k ON n.symbol = k.symbol GROUP BY n.symbol, n.last_time
)
SELECT w.list_name, w.symbol,
       CASE WHEN coalesce(o.failed, false) THEN NULL ELSE coalesce(o.matched, false) END AS valid,
       q.last_time, q.last_price, q.previous_close, q.day_volume
FROM (SELECT DISTINCT list_name, symbol FROM watchlist) w
LEFT JOIN o ON w.symbol = o.query LEFT JOIN q ON w.symbol = q.symbol
