-- Shape and token checks of every current run correlation matrix against its atlas size.
WITH listed AS (
    SELECT path, modified_at, content FROM matrix_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
          'sub-[^_/]+_[^_/]+_task-[^_/]+_run-[^_/]+_feature-[^_/]+_atlas-[^_/]+_desc-correlation_matrix\.tsv')
), latest AS (
    SELECT path, arg_max(content, modified_at) AS content FROM listed GROUP BY path
), sizes AS (
    SELECT atlas, count(*) AS r FROM (SELECT DISTINCT atlas, roi FROM atlas_regions) GROUP BY atlas
), split AS (
    SELECT path, regexp_extract(regexp_extract(path, '[^/]*$'), '_atlas-([^_]+)_', 1) AS atlas,
           string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS pieces
    FROM latest
), lined AS (
    SELECT path, atlas,
           CASE WHEN pieces[len(pieces)] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END AS lines
    FROM split
), checked AS (
    SELECT l.path, l.atlas, CAST(len(l.lines) AS INTEGER) AS n_lines, s.r,
           len(l.lines) = s.r AND list_bool_and(list_transform(l.lines, lambda x: len(string_split(x, chr(9))) = s.r)) AS shape_ok,
           list_bool_and(list_transform(l.lines, lambda x: list_bool_and(list_transform(string_split(x, chr(9)),
               lambda t: regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR lower(t) = 'nan')))) AS tokens_ok
    FROM lined l LEFT JOIN sizes s ON s.atlas = l.atlas
)
SELECT path, atlas, n_lines,
       r IS NOT NULL AND shape_ok AND coalesce(tokens_ok, true) AS valid,
       CASE WHEN r IS NULL THEN 'atlas' WHEN NOT shape_ok THEN 'shape' WHEN NOT coalesce(tokens_ok, true) THEN 'token' END AS reason
FROM checked
