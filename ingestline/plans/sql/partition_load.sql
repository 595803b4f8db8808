-- Records, keyless records, payload bytes and offset range per topic partition.
SELECT topic, "partition",
       count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS keyless_records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
       min("offset") AS first_offset,
       max("offset") AS last_offset
FROM event_messages
GROUP BY ALL
