-- Every ordered pair of documents whose five-word shingles have a Jaccard similarity of 0.8 or more.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
),
sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
)
SELECT one.doc_id, other.doc_id AS other_id
FROM sized AS one
JOIN sized AS other ON other.shingle = one.shingle AND other.doc_id <> one.doc_id
GROUP BY one.doc_id, other.doc_id, one.size, other.size
HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
