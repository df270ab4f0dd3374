WITH asking AS (FROM requests)
SELECT record_id, op, a.* EXCLUDE (record_id) FROM asking JOIN ${answers} a USING (record_id)
