-- Count, area and density for every zone and threshold that a request or a work item names.
WITH asked AS (
    SELECT unnest([zone_id, zone_a, zone_b]) AS zone_id, coalesce(confidence_min, 0) AS threshold FROM requests
    UNION
    SELECT unnest([request.zone_id, request.zone_a, request.zone_b]), coalesce(request.confidence_min, 0)
    FROM work_items
)
SELECT a.zone_id, a.threshold, count(f.feature_id) AS n,
       coalesce(avg(f.area), 0) AS avg_area, coalesce(sum(f.area), 0) AS total_area,
       coalesce(z.zone_area, 1) AS zone_area, count(f.feature_id) / coalesce(z.zone_area, 1) AS density
FROM asked a
LEFT JOIN zones z ON z.zone_id = a.zone_id
LEFT JOIN features f ON f.zone_id = a.zone_id AND f.confidence >= a.threshold
GROUP BY a.zone_id, a.threshold, z.zone_area
