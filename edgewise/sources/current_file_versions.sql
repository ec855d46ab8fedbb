-- Latest listed version of every path of both file tables, with listing and version counts.
WITH listed AS (
    SELECT 'sidecar_files' AS source, * FROM sidecar_files
    UNION ALL
    SELECT 'matrix_files' AS source, * FROM matrix_files
), counts AS (
    SELECT source, path, max(modified_at) AS latest, count(*) AS n_rows, count(DISTINCT modified_at) AS n_versions
    FROM listed GROUP BY source, path
)
SELECT DISTINCT c.path, c.source, c.latest AS modified_at, l.length, l.content, c.n_rows, c.n_versions
FROM counts c JOIN listed l ON l.source = c.source AND l.path = c.path AND l.modified_at = c.latest
