"""Models fitted to the request log, for capacity planning and for setting limits."""
