-- Region pairs i < j of every atlas with both labels as written.
WITH regions AS (SELECT DISTINCT atlas, roi, label FROM atlas_regions)
SELECT a.atlas,
       CAST(row_number() OVER (PARTITION BY a.atlas ORDER BY a.roi, b.roi) - 1 AS INTEGER) AS edge_id,
       CAST(a.roi AS INTEGER) AS i, CAST(b.roi AS INTEGER) AS j, a.label AS label_i, b.label AS label_j
FROM regions a JOIN regions b ON a.atlas = b.atlas AND a.roi < b.roi
