-- Per upload folder: the files an earlier run committed, and what a restart still reads.
WITH landed AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1, 's') AS folder, file_path, modified_at,
         file_path NOT IN (SELECT file_path FROM upload_commits) AS unread
  FROM upload_lines
), committed AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1, 's') AS folder, count(DISTINCT file_path) AS files
  FROM upload_commits GROUP BY ALL
)
SELECT l.folder, coalesce(any_value(c.files), 0) AS committed_files,
       count(DISTINCT l.file_path) FILTER (l.unread) AS files_to_read,
       count(*) FILTER (l.unread) AS lines_to_read,
       min(l.modified_at) FILTER (l.unread) AS resume_at
FROM landed l LEFT JOIN committed c ON c.folder = l.folder
GROUP BY l.folder
