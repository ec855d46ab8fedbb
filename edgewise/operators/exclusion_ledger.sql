-- Exclusion status of every phenotype subject for strategy Base, atlas grid24, SCZ against CTRL.
WITH typed AS (
    SELECT CASE WHEN participant_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE participant_id END AS participant_id, CASE WHEN diagnosis IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE diagnosis END AS diagnosis, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender,
           CAST(CASE WHEN age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE age END AS DOUBLE) AS age, CASE WHEN site IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE site END AS site, CAST(CASE WHEN iq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE iq END AS DOUBLE) AS iq,
           CASE WHEN handedness IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE handedness END AS handedness
    FROM participants
), sheet AS (
    SELECT DISTINCT *, CASE WHEN starts_with(participant_id, 'sub-') THEN participant_id ELSE 'sub-' || participant_id END AS subject
    FROM typed WHERE participant_id IS NOT NULL
), subjects AS (
    SELECT subject, min(participant_id) AS participant_id, count(*) AS n_rows, any_value(diagnosis) AS diagnosis
    FROM sheet GROUP BY subject
), side_files AS (
    SELECT path, arg_max(content, modified_at) AS content FROM sidecar_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
          'sub-[^_/]+_[^_/]+_task-[^_/]+_run-[^_/]+_feature-[^_/]+_atlas-[^_/]+_timeseries\.json')
    GROUP BY path
), side_parsed AS (
    SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(sub-[^_]+)_', 1) AS subject,
           regexp_extract(regexp_extract(path, '[^/]*$'), '_feature-([^_]+)_', 1) AS strategy,
           CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                 AND json_type(content, '$.FDMean') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND json_type(content, '$.FDMax') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                THEN true ELSE false END AS ok,
           CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.FDMean') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                THEN CAST(json_extract(content, '$.FDMean') AS DOUBLE) END AS fd_mean,
           CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.FDMax') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                THEN CAST(json_extract(content, '$.FDMax') AS DOUBLE) END AS fd_max
    FROM side_files
), side AS (
    SELECT subject, strategy, count(*) AS n_sidecars, bool_or(NOT ok) AS any_bad,
           bool_or(fd_max > 3.0) AS any_max, bool_or(fd_mean > 0.5) AS any_mean,
           CASE WHEN bool_and(ok) THEN avg(fd_mean) END AS mean_fd
    FROM side_parsed GROUP BY subject, strategy
), mat_files AS (
    SELECT path, arg_max(content, modified_at) AS content FROM matrix_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
          'sub-[^_/]+_[^_/]+_task-[^_/]+_run-[^_/]+_feature-[^_/]+_atlas-[^_/]+_desc-correlation_matrix\.tsv')
    GROUP BY path
), sizes AS (
    SELECT atlas, count(*) AS r FROM (SELECT DISTINCT atlas, roi FROM atlas_regions) GROUP BY atlas
), mat_split AS (
    SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(sub-[^_]+)_', 1) AS subject,
           regexp_extract(regexp_extract(path, '[^/]*$'), '_feature-([^_]+)_', 1) AS strategy,
           regexp_extract(regexp_extract(path, '[^/]*$'), '_atlas-([^_]+)_', 1) AS atlas,
           string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS pieces
    FROM mat_files
), mat_lines AS (
    SELECT subject, strategy, atlas,
           CASE WHEN pieces[len(pieces)] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END AS lines
    FROM mat_split
), mats AS (
    SELECT l.subject, l.strategy, l.atlas, count(*) AS n_matrices
    FROM mat_lines l JOIN sizes s ON s.atlas = l.atlas
    WHERE len(l.lines) = s.r
      AND list_bool_and(list_transform(l.lines, lambda x: len(string_split(x, chr(9))) = s.r))
      AND list_bool_and(list_transform(l.lines, lambda x: list_bool_and(list_transform(string_split(x, chr(9)),
              lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR lower(t) = 'nan'))))
    GROUP BY l.subject, l.strategy, l.atlas
)
SELECT p.subject, p.participant_id,
       CASE WHEN p.n_rows > 1 THEN 'duplicate_id'
                WHEN coalesce(s.n_sidecars, 0) = 0 THEN 'no_sidecar'
                WHEN s.any_bad THEN 'bad_sidecar'
                WHEN s.any_max THEN 'fd_max'
                WHEN s.any_mean THEN 'fd_mean'
                WHEN coalesce(m.n_matrices, 0) = 0 THEN 'no_matrix'
                WHEN p.diagnosis IS NULL OR p.diagnosis NOT IN ('SCZ', 'CTRL') THEN 'not_in_contrast'
                ELSE 'included' END AS status,
       coalesce(s.n_sidecars, 0) AS n_sidecars, coalesce(m.n_matrices, 0) AS n_matrices, s.mean_fd
FROM subjects p
LEFT JOIN side s ON s.subject = p.subject AND s.strategy = 'Base'
LEFT JOIN mats m ON m.subject = p.subject AND m.strategy = 'Base' AND m.atlas = 'grid24'
