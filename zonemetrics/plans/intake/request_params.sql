WITH parsed AS (
    SELECT record_id, request_id, op, zone_id, zone_a, zone_b,
           if(readable AND given_threshold IS NULL, 0, confidence_min) AS threshold,
           if(readable AND given_bins IS NULL, 5, try_cast(bins AS INT)) AS bins
    FROM ${decoded_requests}
)
SELECT *,
       coalesce(threshold IS NOT NULL AND (op IN ('Q1', 'Q2', 'Q3', 'Q4') OR op = 'Q5' AND bins >= 1), false) AS valid
FROM parsed
