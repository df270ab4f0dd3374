-- Raw requests, with their two numbers both as given and as parsed.
WITH messages AS (FROM request_messages),
grammar AS (SELECT '\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*' AS json_number)
SELECT record_id, ts, body IS NOT NULL AS readable,
       body ->> 'request_id' AS request_id, body ->> 'operacion' AS op, body ->> 'zona_id' AS zone_id,
       body ->> 'zona_id_a' AS zone_a, body ->> 'zona_id_b' AS zone_b,
       body ->> 'confidence_min' AS given_threshold, body ->> 'bins' AS given_bins,
       CASE WHEN regexp_full_match(given_threshold, (FROM grammar))
            THEN try_cast(given_threshold AS DOUBLE) END AS confidence_min,
       CASE WHEN regexp_full_match(given_bins, (FROM grammar))
            THEN try_cast(trunc(try_cast(given_bins AS DOUBLE)) AS HUGEINT) END AS bins
FROM ${json_objects}
