WITH asking AS (FROM requests)
SELECT zone_id, threshold, bins, bin_index, upper_edge, frequency FROM ${asked_bins}
