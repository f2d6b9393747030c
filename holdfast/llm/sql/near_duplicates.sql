WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct(list_transform(
        generate_series(1, least(len(words), greatest(len(words) - 2, 1))),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM worded
), tokens AS (
    SELECT row_no, doc_id, len(shingles) AS n, unnest(shingles) AS shingle
    FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM tokens a JOIN tokens b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
