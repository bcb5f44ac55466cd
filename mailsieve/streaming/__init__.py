"""Structured Streaming jobs: landed fetches to entries, rotating-feed discovery and sign-up
screening as rows arrive."""
