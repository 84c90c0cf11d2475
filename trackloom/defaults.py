"""Music service API limits and default job parameters."""

from datetime import date

# API limits: tracks per playlist, ids per request, items per page.
PART_SIZE = 10_000
BATCH_SIZE = 100
PAGE_SIZE = 100

# The two playlists that pairwise reports compare.
FIRST_PLAYLIST = "playlist_1"
SECOND_PLAYLIST = "playlist_2"

# Named queries use a fixed merge date instead of today so that their results are reproducible.
QUERY_RUN_DATE = date(2026, 3, 1)
