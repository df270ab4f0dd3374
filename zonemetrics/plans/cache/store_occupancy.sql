WITH stores AS (
    SELECT DISTINCT cache_key, epoch_us(ts) AS begins FROM responses WHERE cache_key <> ''
), spans AS (
    SELECT begins, least(begins + 60000000, lead(begins) OVER (PARTITION BY cache_key ORDER BY begins)) AS ends
    FROM stores
), changes AS (
    SELECT unnest([begins, ends, ends // 60000000 * 60000000]) AS instant, unnest([1, -1, 0]) AS change FROM spans
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS live,
           lead(instant) OVER (ORDER BY instant) - instant AS lasts
    FROM changes GROUP BY instant
)
SELECT to_timestamp(instant // 60000000 * 60) AS minute_start, max(live)::BIGINT AS peak_keys,
       sum(live * lasts) / 6e7 AS avg_keys
FROM levels WHERE live > 0 GROUP BY minute_start
