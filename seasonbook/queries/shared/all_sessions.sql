-- uses: session_entries
SELECT * FROM session_entries WHERE is_earliest
