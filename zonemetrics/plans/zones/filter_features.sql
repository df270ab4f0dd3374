SELECT feature_id, zone_id, area, confidence FROM features WHERE zone_id = 'AV-01' AND confidence >= 0.5
