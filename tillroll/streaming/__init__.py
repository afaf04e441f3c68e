"""Continuous versions of ingest, staging, quarantine and the keyed tables."""
