WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
         FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    coalesce((SELECT min(b) FROM reachable WHERE a = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
