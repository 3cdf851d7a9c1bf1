"""Structured Streaming jobs that keep training-monitoring results current as
score batches land."""
