"""Deduplicating and merging playlists.

Only entries with exactly the same track id are duplicates. A remaster or a remix has a different id
and is kept, even if its name or ISRC is the same.
"""
