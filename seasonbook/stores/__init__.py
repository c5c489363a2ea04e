"""Storage for job outputs: the activity store, ledger and outbox, live tables and reports.

All data is plain Parquet or JSON, in one of three layouts: bucketed tables for lookups by key
(`bucketed`), Spark's file sink for append-only streams (`file_sink`), and folders with a commit
marker for atomic multi-row writes (`batches`). Stored rows are never overwritten or deleted, so a
job interrupted at any point leaves the previous state readable. Each folder supports only one
writer at a time.
"""
