WITH measured AS (
    SELECT zone_id, threshold,
           (SELECT count(*) FROM features f WHERE f.zone_id = z.zone_id AND confidence >= threshold)
               / zone_area AS density,
           (SELECT count(*) FROM requests r
            WHERE r.zone_id = z.zone_id AND op IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5')) AS n_requests
    FROM (SELECT *, unnest([3e-1, 5e-1, 7e-1]) AS threshold FROM zones) z
)
SELECT zone_id, threshold, density,
       rank() OVER (PARTITION BY threshold ORDER BY density DESC)::INT AS density_rank, n_requests,
       rank() OVER (PARTITION BY threshold ORDER BY n_requests DESC)::INT AS demand_rank
FROM measured
