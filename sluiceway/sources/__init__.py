"""Data sources and sinks: explicit schemas, shared folders and the message broker."""
