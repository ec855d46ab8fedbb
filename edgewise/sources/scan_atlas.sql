-- The grid24 atlas's regions in line order.
SELECT DISTINCT CAST(roi AS INTEGER) AS roi, label FROM atlas_regions WHERE atlas = 'grid24'
