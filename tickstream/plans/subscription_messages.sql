-- The subscribe message of each valid watchlist symbol: the symbol as a JSON
-- string with ASCII-only escapes (short forms for quote, backslash and common
-- control characters, lower-case \u escapes of UTF-16 code units otherwise).
WITH o AS (
  SELECT query,
         bool_or(NOT ok) AS failed,
         bool_or(coalesce(ok AND symbol = query, false)) AS matched
  FROM symbol_lookups GROUP BY query
), valid AS (
  SELECT DISTINCT w.symbol FROM watchlist w JOIN o ON w.symbol = o.query
  WHERE NOT o.failed AND o.matched
)
SELECT symbol,
       '{"type": "subscribe", "symbol": "'
       || array_to_string(list_transform(string_split(symbol, ''), lambda c:
            CASE WHEN c = '"' THEN '\"'
                 WHEN c = '\' THEN '\\'
                 WHEN c = chr(10) THEN '\n'
                 WHEN c = chr(13) THEN '\r'
                 WHEN c = chr(9) THEN '\t'
                 WHEN c = chr(8) THEN '\b'
                 WHEN c = chr(12) THEN '\f'
                 WHEN unicode(c) BETWEEN 32 AND 126 THEN c
                 WHEN unicode(c) > 65535
                   THEN printf('\u%04x\u%04x', 55296 + ((unicode(c) - 65536) >> 10),
                               56320 + ((unicode(c) - 65536) & 1023))
                 ELSE printf('\u%04x', unicode(c)) END), '')
       || '"}' AS message
FROM valid
