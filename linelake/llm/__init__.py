"""LLM training data preparation: text filtering, deduplication, mixing and encoding."""
