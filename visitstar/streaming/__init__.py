"""Structured Streaming jobs over visit messages and push deliveries."""
