"""Music service URLs and URIs for tracks and artists. A null id yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

SITE = "https://music.example"
URI_SCHEME = "music"


def track_url(id_col: str = "id", base_url: str = SITE) -> Column:
    """Build the URL of a track's web page."""
    return concat(lit(f"{base_url}/track/"), id_col)


def artist_url(id_col: str = "artist_id", base_url: str = SITE) -> Column:
    """Build the URL of an artist's web page."""
    return concat(lit(f"{base_url}/artist/"), id_col)


def track_uri(id_col: str = "id", scheme: str = URI_SCHEME) -> Column:
    """Build the URI used to add a track to a playlist. Ids that are already URIs are unchanged."""
    track_id = col(id_col)
    uri = concat(lit(f"{scheme}:track:"), track_id)
    return when(track_id.startswith(f"{scheme}:"), track_id).otherwise(uri)
