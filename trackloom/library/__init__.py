"""Profiles of the library and its playlists: size, artists, genres, releases and the catalog."""
