"""DataFrame transformations that perform no I/O apart from materializing intermediate results.

The data is skewed: one account may hold a third of all rows. Per-athlete windows and collected
lists therefore only run over rows pre-aggregated by day, hour or sport. Anything finer-grained
uses `running`, `ranges` or `quantiles`, which distribute a key's rows across many tasks.
"""
