WITH RECURSIVE links AS (
    SELECT zone_a, zone_b FROM requests WHERE op = 'Q4' AND zone_a IS NOT NULL AND zone_b IS NOT NULL
), edges AS (
    SELECT zone_a, zone_b FROM links UNION SELECT zone_b, zone_a FROM links
), reach AS (
    SELECT zone_a AS zone_id, zone_a AS reached FROM edges
    UNION
    SELECT zone_id, zone_b FROM reach JOIN edges ON zone_a = reached
), members AS (
    SELECT zone_id, min(reached) AS group_zone, count(*) AS group_size FROM reach GROUP BY zone_id
), demand AS (
    SELECT group_zone, count(*) AS group_requests FROM links JOIN members ON zone_id = zone_a GROUP BY group_zone
)
SELECT zone_id, group_zone, group_size, group_requests FROM members JOIN demand USING (group_zone)
