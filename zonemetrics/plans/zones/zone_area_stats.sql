SELECT zone_id, threshold, avg_area, total_area
FROM ${zone_measures} m
SEMI JOIN requests r
  ON op = 'Q2' AND r.zone_id IS NOT DISTINCT FROM m.zone_id AND coalesce(confidence_min, 0) = threshold
