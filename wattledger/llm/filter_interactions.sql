WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), alike AS (
    SELECT part, failed, quality, toxic, count(*) AS n FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT alike.*, filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS removed_at
    FROM alike, orders, range(1, 6) AS steps (step)
), counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
