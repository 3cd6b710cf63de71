-- Each top-level field of the JSON-object payloads and the widest kind of its values.
WITH o AS (SELECT payload FROM sale_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
f AS (SELECT unnest(json_keys(payload)) AS field, payload FROM o),
k AS (SELECT field, json_type(payload, '$."' || field || '"') AS t FROM f),
c AS (SELECT field, count(*) AS messages, count(*) FILTER (WHERE t = 'NULL') AS nulls,
    count(*) FILTER (WHERE t = 'BOOLEAN') AS b, count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS i,
    count(*) FILTER (WHERE t = 'DOUBLE') AS d FROM k GROUP BY field)
SELECT field, CASE WHEN messages - nulls = 0 THEN 'string' WHEN b = messages - nulls THEN 'boolean'
    WHEN i = messages - nulls THEN 'bigint' WHEN i + d = messages - nulls THEN 'double' ELSE 'string' END AS kind,
    messages::BIGINT AS messages, nulls::BIGINT AS nulls
FROM c
