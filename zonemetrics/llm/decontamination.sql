-- Document words inside an occurrence of ten consecutive words of a benchmark item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS length, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start) WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, start, length, array_to_string(words[start:start + length - 1], ' ') AS phrase
    FROM texts, (SELECT DISTINCT length FROM phrases), unnest(range(1, len(words) - length + 2)) AS starts(start)
    WHERE NOT is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM windows JOIN phrases USING (phrase, length), unnest(range(start, start + length)) AS covered(place)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
