-- Components of the documents whose sets of three-word shingles have a Jaccard index of at least 0.85.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS here, other.doc_id AS there, count(*) AS in_both
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT here, there
    FROM shared JOIN sizes one ON one.doc_id = here JOIN sizes other ON other.doc_id = there
    WHERE 100 * in_both >= 85 * (one.n_shingles + other.n_shingles - in_both)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other_id
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other_id) AS component_id,
       doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
