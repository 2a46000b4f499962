WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, source, text
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), lines AS (
    SELECT page, site_pages, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM pages
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS holders
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_dropped
    FROM (SELECT *, content <> '' AND holders >= 3 AND holders / site_pages > 0.01 AS dropped FROM counted)
    GROUP BY page
)
SELECT doc_id, documents.source, kept AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM documents
LEFT JOIN pages ON pages.text = documents.text AND pages.source IS NOT DISTINCT FROM documents.source
LEFT JOIN cleaned USING (page)
