"""Sources and sinks: raw feeds, the layered table store and incremental ingest."""
