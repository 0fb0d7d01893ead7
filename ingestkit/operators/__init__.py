"""DataFrame-to-DataFrame operators of the ingest and summary jobs."""
