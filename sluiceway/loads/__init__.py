"""Incremental loads for persisted tables. Every load is idempotent and safe to rerun."""
