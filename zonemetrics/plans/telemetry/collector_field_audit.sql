WITH messages AS (FROM metric_posts),
posts AS (SELECT body FROM ${json_objects} WHERE len(json_keys(body)) > 0),
entries AS (
    SELECT unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS value_type FROM posts
), known_fields AS (
    SELECT unnest(['timestamp', 'tipo', 'clave', 'retry_count', 'latencia', 'service']) AS field_name, true AS listed
)
SELECT field_name, listed IS NOT NULL AS known, (SELECT count(*) FROM posts) - count(value_type) AS n_absent,
       count(*) FILTER (value_type = 'NULL') AS n_null, count(*) FILTER (value_type <> 'NULL') AS n_valued
FROM entries FULL JOIN known_fields USING (field_name) GROUP BY field_name, listed
