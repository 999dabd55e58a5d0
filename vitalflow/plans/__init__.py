"""Jobs: read stored tables, run operators, write result tables."""
