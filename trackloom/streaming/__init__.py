"""Structured Streaming jobs that incrementally update tables as files land.

No watermarks are used: old timestamps are valid history, so late data is never dropped.
"""
