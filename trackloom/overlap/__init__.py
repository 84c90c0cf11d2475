"""Track overlap and similarity between playlists."""
