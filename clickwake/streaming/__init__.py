"""Structured Streaming jobs that keep tables current as logs, journals and requests arrive."""
