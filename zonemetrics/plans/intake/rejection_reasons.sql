SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN op IS NULL OR op NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN 'unknown_operation'
            WHEN op = 'Q4' THEN 'comparison'
            WHEN op = 'Q5' AND given_bins IS NOT NULL AND bins IS NULL THEN 'bad_bins'
            WHEN op <> 'Q5' AND given_threshold IS NOT NULL AND confidence_min IS NULL THEN 'bad_threshold'
       END AS reason,
       count(*) AS n_requests, min(record_id) AS example_record_id
FROM ${decoded_requests} WHERE reason IS NOT NULL GROUP BY hour_start, reason
