"""Data sources and sinks: tables, topics, listings and the dataset store."""
