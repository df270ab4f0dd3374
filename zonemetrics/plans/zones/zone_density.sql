SELECT zone_id, threshold, n, zone_area, density
FROM ${zone_measures} m
SEMI JOIN requests r
  ON op = 'Q3' AND r.zone_id IS NOT DISTINCT FROM m.zone_id AND coalesce(confidence_min, 0) = threshold
