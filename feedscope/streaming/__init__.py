"""Structured Streaming jobs over the topic and landed submissions."""
