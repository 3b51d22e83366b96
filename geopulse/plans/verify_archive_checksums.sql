-- Landed archives' MD5 against the publisher's list.
WITH latest AS (
  SELECT file_name, arg_max(content, landed_at) AS content FROM feed_archives GROUP BY file_name
), a AS (SELECT file_name, md5(content) AS actual_md5, octet_length(content) AS size FROM latest),
e AS (SELECT file_name, lower(md5) AS expected_md5, size_bytes FROM feed_files)
SELECT coalesce(a.file_name, e.file_name) AS file_name, e.expected_md5, a.actual_md5,
       CASE WHEN a.actual_md5 IS NULL THEN 'missing' WHEN e.expected_md5 IS NULL THEN 'unlisted'
            WHEN a.actual_md5 = e.expected_md5 THEN 'match' ELSE 'mismatch' END AS status,
       CASE WHEN a.size IS NOT NULL AND e.size_bytes IS NOT NULL THEN a.size = e.size_bytes END AS size_ok
FROM a FULL OUTER JOIN e ON a.file_name = e.file_name
