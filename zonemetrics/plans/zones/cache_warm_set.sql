WITH demand AS (
    SELECT op, zone_id, coalesce(confidence_min, 0) AS threshold, count(*) AS n_requests
    FROM requests WHERE op IN ('Q1', 'Q2', 'Q3') AND zone_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_requests DESC, op, zone_id, threshold)::INT AS place,
       op, zone_id, threshold, n_requests,
       CASE op WHEN 'Q1' THEN n END AS n,
       CASE op WHEN 'Q2' THEN avg_area END AS avg_area,
       CASE op WHEN 'Q2' THEN total_area END AS total_area,
       CASE op WHEN 'Q3' THEN density END AS density
FROM demand JOIN ${zone_measures} USING (zone_id, threshold)
QUALIFY place <= 100
