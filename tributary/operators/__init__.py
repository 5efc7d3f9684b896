"""DataFrame-to-DataFrame operators: deduplication, merge, shaping, reports."""
