"""Structured Streaming jobs: the batch transformations applied to arriving rows."""
