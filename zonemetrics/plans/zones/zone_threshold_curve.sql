WITH grid AS (
    SELECT zone_id, unnest(range(101)) / 100 AS threshold
    FROM (SELECT zone_id FROM zones UNION SELECT zone_id FROM features) WHERE zone_id IS NOT NULL
)
SELECT g.zone_id, threshold, count(feature_id) AS n, coalesce(avg(area), 0) AS avg_area,
       coalesce(sum(area), 0) AS total_area, n / coalesce(zone_area, 1) AS density
FROM grid g
LEFT JOIN zones z ON z.zone_id = g.zone_id
LEFT JOIN features f ON f.zone_id = g.zone_id AND confidence >= threshold
GROUP BY g.zone_id, threshold, zone_area
