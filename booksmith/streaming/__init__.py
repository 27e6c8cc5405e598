"""Structured Streaming jobs: exports and pages folded in as files arrive."""
