-- The answer to every row of the enclosing statement's table "asking".
WITH measures AS ${zone_measures},
lists AS (
    SELECT zone_id, threshold, bins, list(frequency ORDER BY bin_index) AS frequencies
    FROM ${asked_bins} GROUP BY ALL
)
SELECT r.record_id,
       CASE op WHEN 'Q1' THEN m.n END AS n,
       CASE op WHEN 'Q2' THEN m.avg_area END AS avg_area,
       CASE op WHEN 'Q2' THEN m.total_area END AS total_area,
       CASE op WHEN 'Q3' THEN m.density END AS density,
       CASE op WHEN 'Q4' THEN a.density END AS density_a,
       CASE op WHEN 'Q4' THEN b.density END AS density_b,
       CASE op WHEN 'Q4' THEN if(a.density > b.density, r.zone_a, r.zone_b) END AS winner,
       CASE op WHEN 'Q5' THEN if(m.n = 0, [], l.frequencies) END AS frequencies
FROM (SELECT *, coalesce(confidence_min, 0) AS threshold FROM asking) r
JOIN measures m ON m.zone_id IS NOT DISTINCT FROM r.zone_id AND m.threshold = r.threshold
JOIN measures a ON a.zone_id IS NOT DISTINCT FROM r.zone_a AND a.threshold = r.threshold
JOIN measures b ON b.zone_id IS NOT DISTINCT FROM r.zone_b AND b.threshold = r.threshold
LEFT JOIN lists l ON l.zone_id = r.zone_id AND l.threshold = r.threshold AND l.bins = coalesce(r.bins, 5)
