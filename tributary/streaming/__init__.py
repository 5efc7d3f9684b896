"""Structured Streaming versions of the loads and feed reports."""
