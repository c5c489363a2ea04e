"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
output take an optional `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Queries that can be expressed in SQL have a `.sql` file of the same name in their package. It is an
unoptimized DuckDB reference implementation that tests compare results against; see `definitions`.
"""
