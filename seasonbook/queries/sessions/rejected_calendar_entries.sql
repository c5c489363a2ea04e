-- uses: listed_entries
SELECT page_id, entry_no, athlete_id, fetched_at, event_id, summary, start_text, end_text,
    timing AS reason
FROM listed_entries
WHERE matches AND timing IN ('unreadable', 'negative')
