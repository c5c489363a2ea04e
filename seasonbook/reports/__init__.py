"""Markdown reports, rendered by Spark as one document per athlete and period."""
