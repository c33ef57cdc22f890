"""Table schemas, readers and the output store for jobs."""
