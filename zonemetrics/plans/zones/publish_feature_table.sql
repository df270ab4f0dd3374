SELECT zone_id, count(*) AS n_features, count(*) - count(area) AS no_area,
       count(*) - count(confidence) AS no_confidence, coalesce(sum(area), 0) AS total_area,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM features GROUP BY zone_id
