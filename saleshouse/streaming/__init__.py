"""Structured Streaming jobs over the bronze order-line feed."""
