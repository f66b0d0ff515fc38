"""Structured Streaming jobs: the quota service, scheduled release and live monitors."""
