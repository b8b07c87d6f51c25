"""Structured Streaming jobs and the idempotent key-based writers they use."""
