-- Routed landing files whose full content equals another routed file's.
WITH routed AS (
    SELECT file_name, line_no, line FROM landing_files
    WHERE contains(file_name, 'transactions') OR contains(file_name, 'currencies')
), content AS (
    SELECT file_name, COUNT(*) AS line_count,
           string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
    FROM routed GROUP BY 1
), groups AS (
    SELECT body, MIN(file_name) AS content_group, COUNT(*) AS group_size FROM content GROUP BY body
    HAVING COUNT(*) > 1
)
SELECT c.file_name, g.content_group, g.group_size, c.line_count
FROM content c JOIN groups g USING (body)
