"""Readers for the raw tables, the feed catalog, fetch states and published snapshots."""
