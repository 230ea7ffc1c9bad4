WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS doc,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
    FROM worded
), held AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (doc, other) AS (
    SELECT doc, doc FROM sets
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON links.doc = reached.other
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(others.doc_id) AS component_id
FROM sets own JOIN reached USING (doc) JOIN sets others ON others.doc = reached.other
GROUP BY own.doc, own.doc_id, len(own.shingles)
