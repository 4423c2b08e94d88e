"""Structured Streaming jobs that process files arriving in an inbox directory."""
