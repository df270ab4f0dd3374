WITH measures AS ${zone_measures}
SELECT DISTINCT zone_a, zone_b, a.threshold, a.density AS density_a, b.density AS density_b,
       if(a.density > b.density, zone_a, zone_b) AS winner
FROM requests r
JOIN measures a ON a.zone_id IS NOT DISTINCT FROM zone_a AND a.threshold = coalesce(confidence_min, 0)
JOIN measures b ON b.zone_id IS NOT DISTINCT FROM zone_b AND b.threshold = coalesce(confidence_min, 0)
WHERE op = 'Q4'
