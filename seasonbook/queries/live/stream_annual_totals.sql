-- uses: annual_totals, clean_log
SELECT * FROM annual_totals JOIN (
    SELECT athlete_id, log_year,
        first(seq ORDER BY duration DESC, seq) FILTER (duration IS NOT NULL) AS longest_seq,
        max(received_at) AS last_received_at
    FROM clean_log GROUP BY ALL
) USING (athlete_id, log_year)
