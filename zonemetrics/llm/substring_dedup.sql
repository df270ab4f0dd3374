-- Words inside a 50-word window that a document with a smaller id also holds.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 49], ' ') AS passage
    FROM docs, unnest(range(1, len(words) - 48)) AS starts(start)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM repeats, unnest(range(start, start + 50)) AS covered(place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, place: places IS NULL OR NOT list_contains(places, place)), ' '
    ), '')) AS kept_sha256
FROM docs LEFT JOIN removed USING (doc_id)
