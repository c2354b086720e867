-- The groups of documents whose three-word shingles agree to nine tenths, from all overlaps.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized AS own JOIN sized AS other USING (shingle)
    WHERE own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach
GROUP BY doc_id
