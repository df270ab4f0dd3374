SELECT tick, count(*) AS pending_items, count(DISTINCT cache_key) AS pending_keys,
       (epoch_us(tick) - epoch_us(min(started_at))) / 1e6 AS oldest_age_s
FROM (SELECT *, to_timestamp(5 * (epoch_us(started_at) // 5000000 + unnest(range(4)))) AS tick FROM ${answered_sends})
WHERE tick >= started_at AND tick < least(answered_at, started_at + INTERVAL 15 SECOND)
GROUP BY tick
