-- Records of topic 'events' from the first retained offset of each partition.
SELECT "partition", "offset", "timestamp"
FROM event_messages
WHERE topic = 'events'
