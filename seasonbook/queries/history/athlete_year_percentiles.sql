-- uses: core_metrics
SELECT *,
    rank() OVER (PARTITION BY log_year, metric ORDER BY metric_value DESC) AS place,
    100 * percent_rank() OVER (PARTITION BY log_year, metric ORDER BY metric_value) AS ahead_of_pct
FROM core_metrics
