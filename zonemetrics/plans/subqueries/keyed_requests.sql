-- Requests with both of their cache keys.
WITH spelt AS (
    SELECT *,
           CASE op WHEN 'Q1' THEN 'count' WHEN 'Q2' THEN 'area' WHEN 'Q3' THEN 'density' END AS prefix,
           coalesce(zone_id, 'None') AS z,
           coalesce(bins, 5) AS b,
           regexp_replace(confidence_min::VARCHAR::DECIMAL(38, 24)::VARCHAR, '(\.\d+?)0*$', '\1') AS c
    FROM requests
)
SELECT * EXCLUDE (prefix, z, b, c),
       CASE op WHEN 'Q5' THEN 'dist:' || z || ':bins=' || b
               ELSE prefix || ':' || z || ':conf=' || coalesce(c, '0.5') END AS cache_key,
       CASE WHEN op = 'Q4' THEN 'compare:' || coalesce(zone_a, 'None') || ':' || coalesce(zone_b, 'None')
            WHEN op = 'Q5' AND b >= 1 THEN 'dist:' || z || ':bins=' || b
            ELSE prefix || ':' || z END || ':conf=' || coalesce(c, '0.0') AS complete_key
FROM spelt
