"""Data sources and sinks: the topic, input datasets and stored tables."""
