"""Structured Streaming jobs: the live path, landing, hot state and live alerts."""
