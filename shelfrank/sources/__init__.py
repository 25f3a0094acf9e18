"""Data I/O: feed schemas, readers, persisted tables and sinks."""
