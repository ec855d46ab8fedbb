-- Current run sidecars and run correlation matrices with the entities of their file names.
WITH listed AS (
    SELECT 'sidecar' AS kind, path, modified_at FROM sidecar_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
          'sub-[^_/]+_[^_/]+_task-[^_/]+_run-[^_/]+_feature-[^_/]+_atlas-[^_/]+_timeseries\.json')
    UNION ALL
    SELECT 'matrix' AS kind, path, modified_at FROM matrix_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
          'sub-[^_/]+_[^_/]+_task-[^_/]+_run-[^_/]+_feature-[^_/]+_atlas-[^_/]+_desc-correlation_matrix\.tsv')
), latest AS (
    SELECT kind, path, max(modified_at) AS modified_at, count(DISTINCT modified_at) AS n_versions
    FROM listed GROUP BY kind, path
), named AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name FROM latest
)
SELECT path, kind,
       regexp_extract(name, '^(sub-[^_]+)_', 1) AS subject,
       regexp_extract(name, '^sub-[^_]+_([^_]+)_', 1) AS session,
       regexp_extract(name, '_task-([^_]+)_', 1) AS task,
       TRY_CAST(regexp_extract(name, '_run-([^_]+)_', 1) AS INTEGER) AS run,
       regexp_extract(name, '_feature-([^_]+)_', 1) AS strategy,
       regexp_extract(name, '_atlas-([^_]+)_', 1) AS atlas,
       modified_at, n_versions
FROM named
