-- A breadth-first search that carries each athlete's visited pages along.
WITH RECURSIVE pages AS (
    SELECT DISTINCT page_id, athlete_id, page_token, nullif(next_page_token, '') AS next_token
    FROM calendar_pages
), reached AS (
    SELECT page_id, athlete_id, next_token, page_id AS first_page_id, 1 AS page_no,
        []::BIGINT[] AS visited
    FROM pages WHERE page_token IS NULL
    UNION ALL
    SELECT p.page_id, p.athlete_id, p.next_token, min(first_page_id), min(page_no) + 1,
        any_value(visited) || list(p.page_id) OVER (PARTITION BY p.athlete_id)
    FROM reached r JOIN pages p ON p.athlete_id = r.athlete_id AND p.page_token = r.next_token
    WHERE NOT list_contains(visited, p.page_id)
    GROUP BY p.page_id, p.athlete_id, p.next_token
)
SELECT page_id, pages.athlete_id, first_page_id, page_no,
    coalesce(first_page_id IN (SELECT first_page_id FROM reached WHERE next_token IS NULL), false)
        AS is_complete
FROM pages LEFT JOIN reached USING (page_id)
