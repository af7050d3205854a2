-- Every field of every trade that breaks the wire schema, for frames that
-- are JSON objects whose data is an array.
WITH f AS (
  SELECT DISTINCT ON (frame_id) frame_id, raw FROM feed_frames
), j AS (
  SELECT frame_id, CASE WHEN json_valid(raw) THEN raw END AS js FROM f
), items AS (
  SELECT frame_id, u.x, u.pos - 1 AS pos
  FROM j, LATERAL (SELECT unnest(json_extract(j.js, '$.data[*]')) AS x,
                          generate_subscripts(json_extract(j.js, '$.data[*]'), 1) AS pos) u
  WHERE json_type(j.js) = 'OBJECT' AND json_type(j.js, '$.data') = 'ARRAY'
), fields AS (
  SELECT frame_id, pos, x, f.field, f.ok_types
  FROM items, (VALUES ('s', ['VARCHAR']), ('p', ['BIGINT', 'UBIGINT', 'DOUBLE']),
                      ('t', ['BIGINT', 'UBIGINT']), ('v', ['BIGINT', 'UBIGINT', 'DOUBLE'])) f(field, ok_types)
  WHERE json_type(x) = 'OBJECT'
)
SELECT frame_id, CAST(pos AS INTEGER) AS pos, '*' AS field, 'not_object' AS issue
FROM items WHERE json_type(x) <> 'OBJECT'
UNION ALL
SELECT frame_id, CAST(pos AS INTEGER), field,
       CASE WHEN NOT json_exists(x, '$.' || field) THEN 'missing'
            WHEN json_type(x, '$.' || field) = 'NULL' THEN 'null'
            ELSE 'wrong_type' END
FROM fields
WHERE NOT json_exists(x, '$.' || field)
   OR NOT list_contains(ok_types, json_type(x, '$.' || field))
   OR (field = 't' AND json_type(x, '$.t') = 'UBIGINT'
       AND CAST(json_extract_string(x, '$.t') AS HUGEINT) > 9223372036854775807)
UNION ALL
SELECT frame_id, CAST(pos AS INTEGER), 'c', 'wrong_type'
FROM items
WHERE json_type(x) = 'OBJECT' AND json_exists(x, '$.c') AND json_type(x, '$.c') <> 'NULL'
  AND NOT (json_type(x, '$.c') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(x, '$.c[*]'),
                 lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true))
