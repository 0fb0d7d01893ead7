"""Jobs: entry points that read tables, run operators and write results."""
