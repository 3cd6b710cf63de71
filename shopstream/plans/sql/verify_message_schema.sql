-- Per expected field: payloads lacking it, holding null or the wrong type; other names seen.
WITH m AS (SELECT payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM sale_messages),
e(field, pos, kind) AS (VALUES ('order_id', 0, 'integer'), ('customer_id', 1, 'integer'), ('customer_name', 2, 'string'), ('product_id', 3, 'integer'), ('product_name', 4, 'string'), ('product_category', 5, 'string'), ('payment_type', 6, 'string'), ('qty', 7, 'integer'), ('price', 8, 'number'), ('time', 9, 'string'), ('country', 10, 'string'), ('city', 11, 'string'), ('ecommerce_website_name', 12, 'string'), ('payment_txn_id', 13, 'string'), ('payment_txn_success', 14, 'boolean'), ('failure_reason', 15, 'string')),
x AS (SELECT e.field, json_type(m.payload, '$."' || e.field || '"') AS t, e.kind FROM m, e WHERE m.is_object),
known AS (SELECT field, true AS expected,
    count(*) FILTER (WHERE t IS NULL)::BIGINT AS missing,
    count(*) FILTER (WHERE t = 'NULL')::BIGINT AS nulls,
    count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL' AND NOT (
        (kind = 'integer' AND t IN ('BIGINT', 'UBIGINT')) OR (kind = 'number' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        OR (kind = 'boolean' AND t = 'BOOLEAN') OR (kind = 'string' AND t = 'VARCHAR')))::BIGINT AS wrong_type,
    0::BIGINT AS unexpected
    FROM x GROUP BY field),
other AS (SELECT field, false AS expected, 0::BIGINT AS missing, 0::BIGINT AS nulls, 0::BIGINT AS wrong_type,
    count(*)::BIGINT AS unexpected
    FROM (SELECT unnest(json_keys(payload)) AS field FROM m WHERE is_object)
    WHERE field NOT IN (SELECT field FROM e) GROUP BY field),
bad AS (SELECT NULL::VARCHAR AS field, NULL::BOOLEAN AS expected, count(*) FILTER (WHERE NOT is_object)::BIGINT AS missing,
    0::BIGINT AS nulls, 0::BIGINT AS wrong_type, 0::BIGINT AS unexpected FROM m)
SELECT * FROM bad UNION ALL SELECT * FROM known UNION ALL SELECT * FROM other
