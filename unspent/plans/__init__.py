"""Batch jobs that maintain persisted tables: loads, builds, merges, refreshes and backfills."""
