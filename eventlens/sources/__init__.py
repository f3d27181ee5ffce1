"""Table, line, ingestion and connector sources and sinks."""
