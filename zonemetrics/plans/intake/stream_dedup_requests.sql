SELECT record_id, ts, request_id, op, zone_id FROM requests
QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY request_id ORDER BY ts, record_id) = 1
