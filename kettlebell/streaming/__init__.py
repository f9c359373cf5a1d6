"""Structured Streaming jobs over the session export."""
