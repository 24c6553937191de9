WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT kind, id, unnest(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
         FOR i IN generate_series(1, len(words) - 4)]) AS shingle
    FROM split
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles
    WHERE kind = 'item'
)
SELECT shingles.id AS doc_id, items.id AS item_id, n_shingles, count(*) AS n_shared,
    count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE kind = 'document'
GROUP BY doc_id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
