-- uses: all_sessions
SELECT athlete_id, date_trunc('month', start_local)::DATE AS month_start, session_kind,
    count(*) AS sessions,
    sum(duration_s) / 3600 AS hours,
    count(*) - count(synced) AS unsynced
FROM all_sessions
LEFT JOIN (SELECT DISTINCT *, true AS synced FROM sync_ledger) USING (athlete_id, event_id)
GROUP BY ALL
