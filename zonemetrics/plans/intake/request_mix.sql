WITH classed AS (
    SELECT *, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
           if(op IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), op, 'junk') AS op_class
    FROM requests LEFT JOIN zones USING (zone_id)
)
SELECT hour_start, op_class, op_class IN ('Q4', 'junk') AS rejected, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS hour_share,
       count(DISTINCT zone_id) AS distinct_zones, count(*) - count(zone_area) AS unlisted,
       count(*) - count(confidence_min) AS no_threshold
FROM classed GROUP BY hour_start, op_class
