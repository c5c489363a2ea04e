-- uses: clean_log
SELECT min(seq) AS first_seq, athlete_id, start_time, type_key, duration,
    count(*) AS copies,
    list_sort(list(DISTINCT activity_id)) AS activity_ids
FROM clean_log
GROUP BY athlete_id, start_time, type_key, duration
HAVING count(DISTINCT activity_id) > 1
