WITH points AS (
    SELECT sec // 3600 AS hour_number, ln(count(*)) AS y,
           ln(row_number() OVER (PARTITION BY hour_number ORDER BY count(*) DESC)) AS x
    FROM ${timed_lookups} GROUP BY hour_number, cache_key
)
SELECT to_timestamp(hour_number * 3600) AS hour_start, count(*) AS n_keys, 0 - regr_slope(y, x) AS exponent,
       regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY hour_number HAVING n_keys > 1
