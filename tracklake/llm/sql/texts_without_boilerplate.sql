WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, content, true AS removed
    FROM lines JOIN sites USING (source)
    WHERE content <> ''
    GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 1000 * count(DISTINCT doc_id) > pages
), cleaned AS (
    SELECT doc_id,
           string_agg(line, chr(10) ORDER BY position) FILTER (removed IS NULL) AS text,
           count(removed) AS lines_removed
    FROM lines LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
    HAVING bool_or(removed IS NULL AND content <> '')
       AND sum(if(removed AND strlen(line) >= 20, strlen(line), 0)) <= greatest(sum(if(removed, 0, strlen(line))), 299)
)
SELECT doc_id, source, coalesce(cleaned.text, documents.text) AS text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
