"""Structured Streaming jobs over the sales feed, with checkpointed state and
restart-safe, per-batch versioned result tables."""
