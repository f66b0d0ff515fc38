"""Per-key rate limiting of request tables and streams on Apache Spark."""
