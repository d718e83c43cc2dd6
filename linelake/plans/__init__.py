"""Batch jobs that build and maintain Silver, and that enrich or reprice stored data."""
