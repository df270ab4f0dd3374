-- The bins of every histogram in the enclosing statement's table "asking".
WITH histograms AS (
    SELECT DISTINCT zone_id, coalesce(confidence_min, 0) AS threshold, coalesce(bins, 5) AS bins
    FROM asking WHERE op = 'Q5' AND coalesce(bins, 5) >= 1
), extremes AS (
    SELECT h.zone_id, threshold, bins, min(confidence) AS least_value, max(confidence) AS greatest_value,
           CASE WHEN least_value < greatest_value THEN 0 WHEN least_value = 0 THEN 1e-3
                ELSE 1e-3 * abs(least_value) END AS spread,
           least_value - spread AS lo, greatest_value + spread AS hi
    FROM histograms h JOIN features f ON f.zone_id = h.zone_id AND confidence >= threshold
    GROUP BY h.zone_id, threshold, bins
), edges AS (
    SELECT zone_id, threshold, bins, i::INT AS bin_index, i * ((hi - lo) / bins) + lo AS lower_edge,
           CASE WHEN i + 1 = bins THEN hi ELSE (i + 1) * ((hi - lo) / bins) + lo END AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS i FROM extremes)
)
SELECT e.zone_id, threshold, bins, bin_index, upper_edge,
       count(*) FILTER ((bin_index = 0 OR confidence > lower_edge) AND confidence <= upper_edge) AS frequency
FROM edges e JOIN features f ON f.zone_id = e.zone_id AND confidence >= threshold
GROUP BY ALL
