"""Structured Streaming jobs that keep readings, dashboards and rankings current."""
