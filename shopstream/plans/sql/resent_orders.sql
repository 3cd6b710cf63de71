-- Orders found at two or more bus positions.
WITH m AS (SELECT DISTINCT topic, topic_part, msg_offset, arrived_at, payload FROM sale_messages),
o AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.order_id') IN ('BIGINT', 'UBIGINT')
        THEN json_extract_string(payload, '$.order_id')::BIGINT END AS order_id FROM m)
SELECT order_id, count(*)::BIGINT AS positions, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    count(DISTINCT payload) = 1 AS identical
FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
