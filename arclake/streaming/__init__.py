"""Structured Streaming versions of the landing-to-silver and gold flows."""
