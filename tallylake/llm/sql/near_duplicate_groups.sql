WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), []) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), common AS (
    SELECT a.row_no, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.row_no, other
    FROM common JOIN sizes a ON a.row_no = common.row_no JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = worded.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = worded.row_no) AS n_links
FROM worded LEFT JOIN sizes USING (row_no)
