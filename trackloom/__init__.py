"""Load, analyse, deduplicate and merge playlists with Apache Spark.

An *entry* is one occurrence of a track in a playlist. A track's *weight* is its entry count.
Listeners re-add the tracks they like, so duplicate entries indicate preference.
"""

__version__ = "0.1.0"
