"""Structured Streaming versions of the snapshot and clickstream jobs."""
