-- uses: listed_entries
SELECT athlete_id, event_id,
    CASE
        WHEN bool_or(synced) THEN 'synced'
        WHEN bool_or(matches AND timing = 'timed') THEN 'pending'
        WHEN bool_or(matches AND timing = 'negative') THEN 'negative'
        WHEN bool_or(matches AND timing = 'unreadable') THEN 'unreadable'
        WHEN bool_or(matches) THEN 'untimed'
        ELSE 'not_matched'
    END AS outcome,
    count(*) AS listings,
    min(fetched_at) AS first_fetched_at
FROM listed_entries
LEFT JOIN (SELECT DISTINCT *, true AS synced FROM sync_ledger) USING (athlete_id, event_id)
GROUP BY athlete_id, event_id
