"""Writers of target tables and of progress records."""
