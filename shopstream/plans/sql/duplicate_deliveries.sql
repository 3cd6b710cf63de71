-- Bus positions delivered more than once, and whether the copies agree.
SELECT topic, topic_part, msg_offset, count(*)::BIGINT AS copies,
    count(DISTINCT (coalesce(payload, '<null>'), arrived_at)) = 1 AS same_payload
FROM sale_messages GROUP BY topic, topic_part, msg_offset HAVING count(*) > 1
