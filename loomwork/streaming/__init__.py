"""Structured Streaming jobs that keep batch results current as rows arrive."""
