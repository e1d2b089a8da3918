"""Structured Streaming jobs: scoring and drift monitoring of arriving requests."""
