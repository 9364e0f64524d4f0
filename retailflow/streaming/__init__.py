"""Structured Streaming jobs that keep the warehouse current from change files."""
