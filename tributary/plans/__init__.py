"""Whole jobs: read, transform, write and commit, composed from the operators."""
