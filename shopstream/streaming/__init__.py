"""Structured Streaming jobs: the same operators as the batch plans, with state in checkpoints."""
