"""Whole jobs: the full build, incremental and backfill runs, and the query catalogue."""
