"""Structured Streaming jobs that keep the stored tables current as rows arrive."""
