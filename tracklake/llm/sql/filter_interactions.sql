WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN marks USING (doc_id)
), kinds AS (
    SELECT part, good, toxic, failed, count(*) AS documents FROM judged GROUP BY ALL
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM kinds, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
    WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step,
           sum(if(arrives AND NOT fails, documents, 0))::BIGINT AS kept,
           sum(if(arrives AND fails, documents, 0))::BIGINT AS removed,
           sum(if(NOT arrives AND fails, documents, 0))::BIGINT AS redundant,
           sum(if(failed = filter_order[step], documents, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails AND good, documents, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails AND toxic, documents, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
