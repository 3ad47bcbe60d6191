"""Structured Streaming counterparts of the batch jobs, with checkpoints for restarts."""
