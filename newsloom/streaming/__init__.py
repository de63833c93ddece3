"""Structured Streaming consumers of the topic."""
