"""Batch jobs. Each takes a session and locations, runs its steps, and writes its own tables."""
