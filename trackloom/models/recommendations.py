"""Recommend tracks for each playlist based on the albums and artists it contains and repeats.

The next track is modeled as a mixture of three sources: an album in the playlist, an artist in it,
or the whole library. Albums and artists are weighted by the playlist's affinity for them, and their
tracks by popularity (playlist count). The mixture weights are estimated from how often a track
shares an album, or failing that an artist, with another track in its playlist.

Each album, artist and the library is a candidate *pool*. Playlists are never joined to each other
or to a whole pool: a playlist with n of a pool's tracks finds its top k unseen tracks among the
first n + k.

The result is identical to exhaustive scoring. A track can only be recommended if it is in the top k
unseen tracks that share all its pools in the playlist, since those ranked above it score at least
as high. That set is either one pool or the *overlap* of an album and an artist, which is treated as
a pool. A recommended track is therefore retrieved through the first of album, artist and library
that contributes to its score. Each pool's tracks are scored without the preceding pool kinds, and
duplicate candidates keep their highest score.

Each playlist also has a score threshold (``bar``) that k of its candidates are guaranteed to reach.
A pool is scanned only as deep as its tracks could reach it, which prunes most pools entirely.

String ids would dominate shuffle size, so playlists, pools and tracks are encoded as integers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trackloom.functions.numbers import total
from trackloom.functions.ordering import descending_sort_keys
from trackloom.operators.codes import build_hash_encoder
from trackloom.operators.numbering import with_ordinal_per_key
from trackloom.operators.ranking import top_k_per_key
from trackloom.operators.skew import salted_join, estimate_salt_count
from trackloom.sources.scratch import materialize

PLACEMENT_KEYS = ["playlist_source", "id"]

# A pool id is a single integer: the pool's hash code, followed by two bits for its kind.
_ALBUM, _ARTIST, _LIBRARY, _OVERLAP = _KINDS = range(4)
_CODE_BITS = 61

# Pool ranks fetched per request row, so that a huge playlist's requests span many tasks.
_PLACES_PER_REQUEST = 1_000

# Tolerances subtracted from score thresholds; they exceed any rounding error in a score.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 1e-9, 1e-19


def placements(entries: DataFrame) -> DataFrame:
    """Return one row per playlist and track, with ``weight``, album, artist and ``first_added``."""
    return entries.groupBy(PLACEMENT_KEYS).agg(
        F.count("*").alias("weight"),
        F.min("added_at").alias("first_added"),
        F.min("album_id").alias("album_id"),
        F.min("artist_id").alias("artist_id"),
    )


def get_latest_tracks(placements_df: DataFrame, min_tracks: int = 5) -> DataFrame:
    """Return the last-added track of each playlist with at least ``min_tracks``, as a test set."""
    recency_key = when(col("first_added").isNotNull(), struct("first_added", "id"))
    return (
        placements_df.groupBy("playlist_source")
        .agg(F.max(recency_key)["id"].alias("id"), F.count("*").alias("tracks"))
        .filter(col("id").isNotNull() & (col("tracks") >= min_tracks))
        .select(PLACEMENT_KEYS)
    )


def generate_recommendations(
    placements_df: DataFrame, k: int = 10, *, census: DataFrame | None = None
) -> DataFrame:
    """Recommend the top ``k`` tracks not already in each playlist, with a 1-based ``rank``.

    ``census`` supplies the string ids and is used to detect skewed tracks. It defaults to
    ``placements_df``; if that is expensive to compute, pass the stored entries it was built from.
    """
    census = placements_df if census is None else census
    encode = build_hash_encoder(
        census, ["playlist_source", "album_id", "artist_id"], _CODE_BITS
    )
    encoded = _encode_placements(
        placements_df, encode, estimate_salt_count(census, ["id"])
    )
    tracks = encoded.filter("row_no = track").select(
        "track", "id", "playlists", "album", "artist"
    )
    playlist_tracks = encoded.filter("id IS NOT NULL")

    pools = materialize(_compute_pool_stats(tracks), "pools")
    affinities = materialize(
        _compute_affinities(playlist_tracks, pools).filter("held < size"), "tastes"
    )
    scores = _score_candidates(
        _generate_candidates(tracks, pools, affinities, k), affinities
    )
    scores = scores.join(playlist_tracks, ["playlist", "track"], "left_anti")
    top_tracks = top_k_per_key(
        scores, ["playlist"], descending_sort_keys("score", "track"), k
    )
    top_tracks = materialize(top_tracks.drop("score"), "best")

    playlists = census.select("playlist_source").distinct()
    return (
        salted_join(top_tracks, tracks.select("track", "id"), ["track"])
        .join(playlists.withColumn("playlist", encode("playlist_source")), "playlist")
        .select("playlist_source", col("ordinal").alias("rank"), "id")
    )


def hit_rate(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one row with the playlists tested and how often the held-out track was recommended."""
    return held_out.join(recommendations, PLACEMENT_KEYS, "left").agg(
        F.count("*").alias("tested_playlists"),
        F.count("rank").alias("hits"),
        try_divide(F.count("rank"), F.count("*")).alias("hit_rate"),
    )


def _encode_pool_id(code: Column, kind: int) -> Column:
    return code * len(_KINDS) + kind


def _pool_kind() -> Column:
    return (col("pool") % len(_KINDS)).cast("int")


def _explode_pools() -> Column:
    return explode(array_compact(array("album", "artist", lit(_LIBRARY)))).alias("pool")


def _encode_placements(
    placements_df: DataFrame, encode: Callable[[str], Column], salt_count: Column
) -> DataFrame:
    """Encode placements as integers, adding each track's album, artist and ``playlists`` count.

    Rows are numbered in id order, and ``track`` is the number of the track's first row.
    Skewed tracks are salted across ``salt_count`` tasks and aggregated in a second pass.
    """
    partition_keys = ["lacks_id", "id", "salt"]
    numbered = (
        placements_df.withColumn("playlist", encode("playlist_source"))
        .select("id", "playlist", "weight", "album_id", "artist_id")
        .withColumns(
            {"lacks_id": isnull("id"), "salt": pmod(xxhash64("playlist"), salt_count)}
        )
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .withColumns(
            {"row_no": monotonically_increasing_id(), "is_hot": salt_count > 1}
        )
    )
    track_aggs = {
        "track": F.min("row_no"),
        "playlists": F.count("*"),
        "album_id": F.min("album_id"),
        "artist_id": F.min("artist_id"),
    }
    row_columns = ["id", "row_no", "playlist", "weight"]
    output_columns = [
        *row_columns,
        "track",
        "playlists",
        _encode_pool_id(encode("album_id"), _ALBUM).alias("album"),
        _encode_pool_id(encode("artist_id"), _ARTIST).alias("artist"),
    ]
    partials = numbered.withColumns(
        {
            name: agg.over(Window.partitionBy(*partition_keys))
            for name, agg in track_aggs.items()
        }
    ).select(
        *output_columns,
        when(col("is_hot"), struct("album_id", "artist_id")).alias("hot"),
    )
    partials = materialize(partials, "placements", compression="zstd")

    hot_rows = partials.filter("hot IS NOT NULL").select(*row_columns, "hot.*")
    hot_stats = hot_rows.groupBy("id").agg(
        *(agg.alias(name) for name, agg in track_aggs.items())
    )
    hot_placements = materialize(
        salted_join(hot_rows.select(row_columns), hot_stats, ["id"]).select(
            output_columns
        ),
        "hot-tracks",
    )
    return partials.filter("hot IS NULL").drop("hot").unionByName(hot_placements)


def _compute_pool_stats(tracks: DataFrame) -> DataFrame:
    """Compute the ``size``, ``reach`` and ``bands`` of each pool with at least two tracks.

    A band is a log2 bucket of tracks by playlist count. It records the minimum (``least``) and
    maximum (``most``) count, and the ``last`` rank that it occupies in the pool.
    """
    bands = (
        tracks.select("playlists", _explode_pools())
        .groupBy("pool", floor(log2("playlists")))
        .agg(
            F.count("*").alias("size"),
            F.sum("playlists").alias("reach"),
            F.min("playlists").alias("least"),
            F.max("playlists").alias("most"),
        )
        .withColumn(
            "last", F.sum("size").over(Window.partitionBy("pool").orderBy(desc("most")))
        )
    )
    return (
        bands.groupBy("pool")
        .agg(
            F.sum("size").alias("size"),
            F.sum("reach").alias("reach"),
            sort_array(collect_list(struct("last", "least", "most"))).alias("bands"),
        )
        .filter("size > 1")
    )


def _min_playlist_count(rank_col: str) -> Column:
    """Return a lower bound on the playlist count of a pool's tracks down to the given rank."""
    return array_max(
        F.filter("bands", lambda band: band["last"] >= col(rank_col))["least"]
    )


def _compute_affinities(playlist_tracks: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the affinity (``pull``) and tracks ``held`` out of ``size``, per playlist and pool.

    A track's score is its playlist count times the summed affinities of its pools.
    """
    playlist_pools = (
        playlist_tracks.select("playlist", "weight", _explode_pools())
        .groupBy("playlist", "pool")
        .agg(
            F.count("*").alias("held"),
            F.sum((1 + log("weight")).cast("decimal(8,6)")).alias("liking"),
        )
    )
    playlist_pools = materialize(playlist_pools, "held-pools")
    kind_weights = _estimate_pool_kind_weights(playlist_pools)
    kind_weight = create_map(
        *(lit(item) for pair in kind_weights.items() for item in pair)
    )[_pool_kind()]
    return (
        salted_join(playlist_pools, pools, ["pool"])
        .withColumn("pull", kind_weight * col("liking") / col("reach"))
        .drop("liking")
    )


def _estimate_pool_kind_weights(playlist_pools: DataFrame) -> dict[int, float]:
    """Estimate each pool kind's mixture weight, with add-one smoothing so that none is zero."""

    def count_tracks(kind: int, min_tracks: int) -> Column:
        is_match = (_pool_kind() == kind) & (col("held") >= min_tracks)
        return total(when(is_match, col("held")))

    album_matches, artist_matches, total_count = playlist_pools.agg(
        count_tracks(_ALBUM, 2), count_tracks(_ARTIST, 2), count_tracks(_LIBRARY, 1)
    ).first()
    matched_count = max(album_matches, artist_matches)
    kind_counts = {
        _ALBUM: album_matches,
        _ARTIST: matched_count - album_matches,
        _LIBRARY: total_count - matched_count,
    }
    return {
        kind: (count + 1) / (total_count + len(kind_counts))
        for kind, count in kind_counts.items()
    }


def _compute_score_thresholds(affinities: DataFrame, k: int) -> DataFrame:
    """Compute the score threshold (``bar``) of each playlist with at least ``k`` unseen tracks.

    The j-th best unseen track in a pool ranks no lower than ``held`` + j, and pools of the same
    kind are disjoint.
    """
    ranks = sequence(col("held") + 1, least(col("held") + k, col("size")))
    lower_bounds = affinities.withColumn("place", explode(ranks)).select(
        "playlist",
        _pool_kind().alias("kind"),
        (_min_playlist_count("place") * col("pull")).alias("sure"),
    )
    return (
        top_k_per_key(lower_bounds, ["playlist", "kind"], [desc("sure")], k)
        .filter(col("ordinal") == k)
        .groupBy("playlist")
        .agg((F.max("sure") * (1 - _RELATIVE_SLACK) - _ABSOLUTE_SLACK).alias("bar"))
    )


def _select_candidate_pools(affinities: DataFrame, k: int) -> DataFrame:
    """Select the pools whose tracks could reach a playlist's threshold, with their scan ``depth``.

    All tracks within that depth appear in ``least`` or more playlists and share the affinities
    in ``pulls``.
    """
    max_affinities = affinities.groupBy("playlist").agg(
        F.max(when(_pool_kind() == _ARTIST, col("pull")).otherwise(0)).alias(
            "by_artist"
        ),
        F.max(when(_pool_kind() == _LIBRARY, col("pull")).otherwise(0)).alias(
            "by_library"
        ),
    )
    bounds = max_affinities.join(
        _compute_score_thresholds(affinities, k), "playlist", "left"
    ).fillna({"bar": 0})
    artist_affinity = when(_pool_kind() == _ALBUM, col("by_artist")).otherwise(0)
    library_affinity = when(_pool_kind() != _LIBRARY, col("by_library")).otherwise(0)
    affinity_upper_bound = col("pull") + artist_affinity + library_affinity
    eligible_bands = F.filter(
        "bands", lambda band: band["most"] * affinity_upper_bound >= col("bar")
    )
    return (
        salted_join(affinities, bounds, ["playlist"])
        .filter(size(eligible_bands) > 0)
        .withColumn("depth", least(col("held") + k, array_max(eligible_bands["last"])))
        .withColumn("least", _min_playlist_count("depth"))
        .withColumn(
            "pulls", struct(col("pull").alias("own"), library_affinity.alias("library"))
        )
        .select("playlist", "pool", "held", "size", "depth", "least", "pulls")
    )


def _build_overlap_pools(album_tracks: DataFrame, pools: DataFrame) -> DataFrame:
    """Build a ``pool`` per album-artist overlap, with its ``rarer`` and ``commoner`` parent pool.

    An overlap is needed only if the album has other tracks that could outrank the artist's.
    """
    overlaps = (
        album_tracks.groupBy("album", "artist", "size")
        .agg(
            F.count("*").alias("shared"),
            _encode_pool_id(F.min("track"), _OVERLAP).alias("overlap"),
        )
        .filter("shared < size")
        .drop("size")
        .withColumn("pool", explode(array("album", "artist")))
    )
    reach_key = struct("reach", "pool")
    return (
        salted_join(materialize(overlaps, "shares"), pools, ["pool"])
        .groupBy("album", "artist", "overlap", "shared")
        .agg(
            F.min(reach_key)["pool"].alias("rarer"),
            F.max(reach_key)["pool"].alias("commoner"),
        )
        .filter("rarer != commoner")
        .withColumnRenamed("overlap", "pool")
    )


def _select_candidate_overlaps(
    parent_pools: DataFrame, overlaps: DataFrame, k: int
) -> DataFrame:
    """Select the overlaps between each playlist's albums and artists, with their scan ``depth``.

    The rarer pool is joined first, so a popular compilation does not fan out to all its artists.
    """
    rarer_pools, commoner_pools = (
        parent_pools.select(
            "playlist",
            col("pool").alias(pool_col),
            struct("held", "pulls").alias(affinity_col),
        )
        for pool_col, affinity_col in [
            ("rarer", "in_rarer"),
            ("commoner", "in_commoner"),
        ]
    )
    depth = least(least("in_rarer.held", "in_commoner.held") + k, col("shared"))
    album_affinities = coalesce("in_rarer.pulls", "in_commoner.pulls")
    return (
        salted_join(rarer_pools, overlaps, ["rarer"])
        .join(commoner_pools, ["playlist", "commoner"])
        .select(
            "playlist", "pool", depth.alias("depth"), album_affinities.alias("pulls")
        )
    )


def _generate_candidates(
    tracks: DataFrame, pools: DataFrame, affinities: DataFrame, k: int
) -> DataFrame:
    """Return the top tracks of each playlist's candidate pools; album tracks include the artist."""
    candidate_pools = materialize(_select_candidate_pools(affinities, k), "wanted")

    def get_pool_cutoffs(kind: int) -> DataFrame:
        by_pool = candidate_pools.filter(_pool_kind() == kind).groupBy("pool")
        return by_pool.agg(F.min("least").alias("least"), F.min("size").alias("size"))

    def get_pool_members(pool: Column, *columns: str) -> DataFrame:
        return tracks.select(pool.alias("pool"), "track", "playlists", *columns)

    album_tracks = salted_join(
        get_pool_members(col("album"), "artist"), get_pool_cutoffs(_ALBUM), ["pool"]
    )
    album_tracks = materialize(album_tracks, "on-albums")
    artist_tracks = salted_join(
        get_pool_members(col("artist")), get_pool_cutoffs(_ARTIST), ["pool"]
    )
    library_tracks = get_pool_members(lit(_LIBRARY)).withColumn(
        "least", get_pool_cutoffs(_LIBRARY).select("least").scalar()
    )
    members = (
        album_tracks.unionByName(artist_tracks, allowMissingColumns=True)
        .unionByName(library_tracks, allowMissingColumns=True)
        .filter("playlists >= least")
        .drop("least", "size")
    )
    depths = candidate_pools.select("playlist", "pool", "depth", "pulls")

    long_album_tracks = album_tracks.filter(col("size") > k).withColumnRenamed(
        "pool", "album"
    )
    overlaps = materialize(_build_overlap_pools(long_album_tracks, pools), "overlaps")
    if not overlaps.isEmpty():
        artist_affinities = affinities.filter(_pool_kind() == _ARTIST)
        parent_pools = candidate_pools.filter(_pool_kind() == _ALBUM).unionByName(
            artist_affinities, allowMissingColumns=True
        )
        depths = depths.unionByName(
            _select_candidate_overlaps(parent_pools, overlaps, k)
        )
        overlap_tracks = salted_join(long_album_tracks, overlaps, ["album", "artist"])
        members = members.unionByName(overlap_tracks.select(members.columns))
    return _get_top_pool_tracks(depths, members)


def _get_top_pool_tracks(depths: DataFrame, members: DataFrame) -> DataFrame:
    """Return the top ``depth`` tracks per playlist and pool, fetched in blocks of ranks."""

    def block_index(rank_col: str) -> Column:
        return floor((col(rank_col) - 1) / _PLACES_PER_REQUEST)

    requests = depths.withColumn(
        "block", explode(sequence(lit(0), block_index("depth")))
    )
    member = struct("ordinal", "track", "playlists", "artist")
    blocks = (
        with_ordinal_per_key(
            members, ["pool"], descending_sort_keys("playlists", "track")
        )
        .groupBy("pool", block_index("ordinal").alias("block"))
        .agg(sort_array(collect_list(member)).alias("members"))
    )
    remaining = col("depth") - col("block") * _PLACES_PER_REQUEST
    return salted_join(
        materialize(requests, "requests"), blocks, ["pool", "block"]
    ).select(
        "playlist",
        "pulls",
        inline(F.slice("members", 1, least(remaining, size("members")))),
    )


def _score_candidates(candidates: DataFrame, affinities: DataFrame) -> DataFrame:
    """Score and deduplicate candidates, adding the artist affinity to those from an album."""

    def score_term(affinity_col: str) -> Column:
        return (col("playlists") * coalesce(affinity_col, lit(0))).cast(
            "decimal(36,20)"
        )

    base_score = (score_term("pulls.own") + score_term("pulls.library")).alias("score")
    scored = candidates.select("playlist", "track", "playlists", "artist", base_score)
    scored = materialize(scored, "candidates", compression="zstd")
    artist_affinities = affinities.filter(_pool_kind() == _ARTIST).withColumnRenamed(
        "pool", "artist"
    )
    return (
        salted_join(
            scored.filter("artist IS NOT NULL"),
            artist_affinities,
            ["playlist", "artist"],
            "left",
        )
        .unionByName(scored.filter("artist IS NULL"), allowMissingColumns=True)
        .groupBy("playlist", "track")
        .agg(F.max(col("score") + score_term("pull")).alias("score"))
    )
