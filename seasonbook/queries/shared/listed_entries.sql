-- The entries with an id on each distinct page, with their times parsed and their titles matched.
SELECT *,
    CASE
        WHEN coalesce(start_text, '') = '' OR coalesce(end_text, '') = '' THEN 'untimed'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'unreadable'
        WHEN end_ts < start_ts THEN 'negative'
        ELSE 'timed'
    END AS timing,
    coalesce(regexp_matches(summary, '🏀|Basketball|Training|\(Heim\)|\(Auswärts\)'), false)
        AS matches
FROM (
    SELECT
        page_id, entry_no::INT AS entry_no, athlete_id, fetched_at,
        e.id AS event_id, e.summary AS summary,
        e.start_at.date_time AS start_text, e.end_at.date_time AS end_text,
        [
            CASE WHEN t >= '0001' AND regexp_full_match(t,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
            THEN TRY_CAST(t AS TIMESTAMPTZ) END
            FOR t IN [e.start_at.date_time, e.end_at.date_time]
        ] AS instants,
        instants[1] AS start_ts, instants[2] AS end_ts
    FROM (
        SELECT page_id, athlete_id, fetched_at,
            unnest(entries) AS e, unnest(range(len(entries))) AS entry_no
        FROM (SELECT DISTINCT ON (page_id) * FROM calendar_pages)
    )
)
WHERE event_id IS NOT NULL
