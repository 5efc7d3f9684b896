"""Readers of landed files and of change-log tables."""
