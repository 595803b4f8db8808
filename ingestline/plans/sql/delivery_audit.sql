-- Per sink and topic partition: records an earlier run read once, read again, skipped, or has not read.
WITH sinks AS (
  SELECT unnest(['raw', 'invalid', 'dead_letter', 'aggregated']) AS sink
), bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM event_messages GROUP BY ALL
), ranges AS (
  SELECT c.sink, c.topic, c."partition", c.committed_at, c.end_offset,
         coalesce(lag(c.end_offset) OVER w, b.first_offset) AS start_offset,
         last_value(c.end_offset) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS reached
  FROM offset_commits c JOIN bounds b USING (topic, "partition")
  WINDOW w AS (PARTITION BY c.sink, c.topic, c."partition" ORDER BY c.committed_at, c.end_offset)
), judged AS (
  SELECT s.sink, m.topic, m."partition",
         count(r.end_offset) FILTER (m."offset" >= r.start_offset AND m."offset" < r.end_offset
                                     AND m."timestamp" <= r.committed_at) AS times,
         coalesce(m."offset" < max(r.reached), false) AS passed
  FROM event_messages m CROSS JOIN sinks s
  LEFT JOIN ranges r ON r.sink = s.sink AND r.topic = m.topic AND r."partition" = m."partition"
  GROUP BY s.sink, m.topic, m."partition", m."offset"
)
SELECT sink, topic, "partition", count(*) FILTER (times = 1) AS read_once, count(*) FILTER (times > 1) AS read_again,
       count(*) FILTER (times = 0 AND passed) AS skipped, count(*) FILTER (times = 0 AND NOT passed) AS unread
FROM judged GROUP BY ALL
