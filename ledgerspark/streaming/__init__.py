"""Structured Streaming jobs. Each restarts from its checkpoint and tolerates a replayed batch."""
