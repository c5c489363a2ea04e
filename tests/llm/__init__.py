"""Tests for the corpus operators. All texts, pages and chat turns built here are synthetic."""
