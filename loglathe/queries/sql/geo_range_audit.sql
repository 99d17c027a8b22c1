-- Bad bounds, overlaps and impossible points in the range table.
WITH good AS (SELECT * FROM geo_ranges WHERE 0 <= lo AND lo <= hi AND hi <= 4294967295)
SELECT a.range_id, 'overlap' AS problem, min(b.range_id) AS other_range_id
FROM good a JOIN good b ON a.lo <= b.hi AND b.lo <= a.hi AND a.range_id != b.range_id
GROUP BY a.range_id
UNION ALL
SELECT range_id, 'bad_bounds', NULL FROM geo_ranges WHERE lo > hi OR lo < 0 OR hi > 4294967295
UNION ALL
SELECT range_id, 'bad_point', NULL FROM geo_ranges
WHERE (lat IS NULL) != (lon IS NULL) OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
