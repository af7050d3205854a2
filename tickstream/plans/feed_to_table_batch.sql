-- Admitted frames to the keyed trade table: per (symbol, timestamp) the trade
-- latest in (received_at, frame_id, position) wins; prices and volumes are
-- JSON numbers read as doubles, then rounded to 32-bit floats.
WITH f AS (
  SELECT DISTINCT ON (frame_id) frame_id, raw, received_at FROM feed_frames
), j AS (
  SELECT frame_id, received_at,
         CASE WHEN json_valid(raw) THEN raw END AS js
  FROM f
), k AS (
  SELECT frame_id,
         coalesce(json_type(js) = 'OBJECT', false) AS is_obj,
         json_exists(js, '$.data') AS has_data,
         json_exists(js, '$.type') AS has_type,
         json_type(js, '$.type') AS type_t,
         json_type(js, '$.data') AS data_t,
         js, received_at
  FROM j
), items AS (
  SELECT frame_id, unnest(json_extract(js, '$.data[*]')) AS x
  FROM k WHERE is_obj AND data_t = 'ARRAY'
), item_checks AS (
  SELECT frame_id,
         bool_or(json_type(x) <> 'OBJECT') AS non_object,
         bool_or(json_type(x) = 'OBJECT' AND NOT (
             coalesce(json_type(x, '$.s') = 'VARCHAR', false)
             AND coalesce(json_type(x, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
             AND coalesce(json_type(x, '$.t') = 'BIGINT'
                          OR (json_type(x, '$.t') = 'UBIGINT'
                              AND CAST(json_extract_string(x, '$.t') AS HUGEINT) <= 9223372036854775807), false)
             AND coalesce(json_type(x, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
             AND (NOT json_exists(x, '$.c') OR json_type(x, '$.c') = 'NULL'
                  OR (json_type(x, '$.c') = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(json_extract(x, '$.c[*]'),
                            lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)))
         )) AS bad_trade,
         count(*) AS n
  FROM items GROUP BY frame_id
), verdict AS (
  SELECT k.frame_id, k.received_at, k.js, coalesce(ic.n, 0) AS n,
         CASE
           WHEN NOT k.is_obj THEN 'not_json'
           WHEN NOT k.has_data THEN 'no_data'
           WHEN NOT k.has_type THEN 'no_type'
           WHEN k.type_t <> 'VARCHAR' OR k.data_t <> 'ARRAY' OR coalesce(ic.non_object, false) THEN 'bad_data'
           WHEN coalesce(ic.bad_trade, false) THEN 'bad_trade'
         END AS reason
  FROM k LEFT JOIN item_checks ic USING (frame_id)
)
, trades AS (
  SELECT v.frame_id, v.received_at, u.pos - 1 AS pos, u.x
  FROM verdict v,
       LATERAL (SELECT unnest(json_extract(v.js, '$.data[*]')) AS x,
                       generate_subscripts(json_extract(v.js, '$.data[*]'), 1) AS pos) u
  WHERE v.reason IS NULL
)
SELECT json_extract_string(x, '$.s') AS symbol,
       CAST(CAST(json_extract(x, '$.p') AS DOUBLE) AS FLOAT) AS price,
       make_timestamp(CAST(json_extract_string(x, '$.t') AS BIGINT) * 1000) AS "timestamp",
       CAST(CAST(json_extract(x, '$.v') AS DOUBLE) AS FLOAT) AS volume,
       CASE WHEN json_type(x, '$.c') = 'ARRAY'
            THEN coalesce(array_to_string(list_filter(json_extract_string(x, '$.c[*]'), lambda e: e IS NOT NULL), ','), '')
       END AS trading_condition
FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY received_at DESC, frame_id DESC, pos DESC) = 1
