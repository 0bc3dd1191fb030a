"""Structured Streaming versions of the traffic, rating and cell jobs, restartable from checkpoints."""
