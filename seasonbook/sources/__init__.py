"""Readers that turn stored tables and raw service responses into typed rows."""
