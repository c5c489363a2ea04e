-- uses: core_metrics
SELECT athlete_id, b.log_year, metric, a.metric_value AS value_1, b.metric_value AS value_2,
    (value_2 - value_1) / nullif(value_1, 0) * 100 AS delta_pct
FROM core_metrics a JOIN core_metrics b USING (athlete_id, metric)
WHERE a.log_year + 1 = b.log_year
