"""Claim ingestion, and the impact of invalid keys, duplicates and late-arriving data on reports."""
