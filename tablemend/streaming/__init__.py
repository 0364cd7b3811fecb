"""Structured Streaming versions of the registry and view jobs, restartable from checkpoints."""
