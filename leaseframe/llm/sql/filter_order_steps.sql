-- Every order of the five filters is tried on every document.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           list_filter([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * list_unique(words) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS fails
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS sequence
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique(sequence) = 5
),
trials AS (
    SELECT *, sequence[step] AS letter, list_contains(fails, letter) AS failing,
           list_has_any(fails, sequence[1:step - 1]) AS gone
    FROM judged, orders, generate_series(1, 5) AS steps(step)
),
counted AS (
    SELECT part, array_to_string(sequence, '') AS filter_order, step::INTEGER AS step, letter,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (failing AND len(fails) = 1) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM trials
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
