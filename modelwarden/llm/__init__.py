"""Transforms that turn a web crawl into LLM training data: filtering, deduplication, scoring and packing."""
