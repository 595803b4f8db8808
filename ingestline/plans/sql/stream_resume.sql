-- Per sink and topic partition: the offset a restart reads from, and the records it reads.
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset
  FROM event_messages GROUP BY ALL
), sinks AS (
  SELECT unnest(['raw', 'invalid', 'dead_letter', 'aggregated']) AS sink
), latest AS (
  SELECT sink, topic, "partition", end_offset AS committed
  FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY sink, topic, "partition"
                             ORDER BY committed_at DESC, end_offset DESC) = 1
), resumes AS (
  SELECT s.sink, b.topic, b."partition",
         CASE WHEN l.committed IS NULL OR l.committed < b.first_offset
                   OR l.committed > b.last_offset + 1 THEN b.first_offset
              ELSE l.committed END AS resume_offset
  FROM bounds b CROSS JOIN sinks s
  LEFT JOIN latest l ON l.sink = s.sink AND l.topic = b.topic AND l."partition" = b."partition"
)
SELECT r.sink, r.topic, r."partition", r.resume_offset,
       (SELECT count(*) FROM event_messages m
        WHERE m.topic = r.topic AND m."partition" = r."partition"
          AND m."offset" >= r.resume_offset) AS records_read
FROM resumes r
