"""Restartable Structured Streaming jobs over payment events and account changes."""
