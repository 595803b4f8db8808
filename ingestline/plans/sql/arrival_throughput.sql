-- Records and payload bytes per topic and arrival minute; a null payload counts 0 bytes.
SELECT topic,
       to_timestamp(floor(epoch("timestamp") / 60) * 60) AS arrival_minute,
       count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes
FROM event_messages
GROUP BY ALL
