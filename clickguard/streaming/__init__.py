"""Structured Streaming jobs. Each builder returns a ``StreamJob`` to run live or on a backlog."""
