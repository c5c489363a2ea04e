"""End-to-end jobs that combine sources, operators and stores. All are safe to rerun."""
