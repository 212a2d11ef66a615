"""Jobs that load source data into target tables."""
