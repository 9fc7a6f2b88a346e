"""Structured Streaming jobs. Each resumes from its checkpoint and processes batches idempotently."""
