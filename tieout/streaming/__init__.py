"""Restartable Structured Streaming jobs that compare rows as they arrive."""
