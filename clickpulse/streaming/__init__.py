"""Structured Streaming jobs: the live boards, hourly counts and ingestion over growing tables."""
