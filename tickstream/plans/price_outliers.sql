-- Keyed trades priced far off the median of the 21 trades around them.
WITH keyed AS (
  SELECT symbol, price, "timestamp"
  FROM stored_trades
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY frame_id DESC, pos DESC) = 1
), windows AS (
  SELECT symbol, "timestamp", price, list_sort(list(price::DOUBLE) OVER (
    PARTITION BY symbol ORDER BY "timestamp" ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS p
  FROM keyed
  WHERE isfinite(price)
), medians AS (
  SELECT *, (p[(len(p) + 1) // 2] + p[len(p) // 2 + 1]) / 2 AS median FROM windows
), distances AS (
  SELECT *, list_sort(list_transform(p, lambda x: abs(x - median))) AS d FROM medians
), spreads AS (
  SELECT *, (d[(len(d) + 1) // 2] + d[len(d) // 2 + 1]) / 2 AS spread FROM distances
)
SELECT symbol, "timestamp", price, median, spread
FROM spreads
WHERE abs(price - median) > 5 * spread AND 100 * abs(price - median) > abs(median)
