"""Structured Streaming jobs that keep the donation tables current as raw rows arrive."""
