"""Tests for the models against NumPy reference implementations and on held-out tracks."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    entry,
    run_reference_sql,
    collect_sorted,
    write_table,
)
from trackloom.models import estimates, favorites, moods, recommendations
from trackloom.plans import training
from trackloom.sources.folder import read_table, get_table_path
from trackloom.sources.scratch import materialize

ARTIST_MEAN_ERROR_SQL = """
    WITH known AS (
        SELECT min(artist_id) AS artist_id, min({0}) AS truth, id[1] BETWEEN '0' AND '9' AS is_test
        FROM tracks JOIN audio_features ON track_id = id
        GROUP BY id
    ), guessed AS (
        SELECT *, coalesce(
            avg(truth) FILTER (NOT is_test AND artist_id IS NOT NULL) OVER (PARTITION BY artist_id),
            avg(truth) FILTER (NOT is_test) OVER ()
        ) AS guess
        FROM known
    )
    SELECT sqrt(avg((guess - truth) ** 2)) FROM guessed WHERE is_test
"""

TRAIN_TEST_SPLIT_SQL = """
    WITH held_out AS (
        SELECT playlist_source, id
        FROM tracks
        GROUP BY playlist_source, id
        QUALIFY count(*) OVER (PARTITION BY playlist_source) >= 5 AND min(added_at) IS NOT NULL
            AND row_number() OVER (
                PARTITION BY playlist_source ORDER BY min(added_at) DESC NULLS LAST, id DESC
            ) = 1
    ), training AS (SELECT * FROM tracks ANTI JOIN held_out USING (playlist_source, id))
"""

SAME_ALBUM_HITS_SQL = f"""
    {TRAIN_TEST_SPLIT_SQL}, catalog AS (
        SELECT id, min(album_id) AS album, count(DISTINCT playlist_source) AS playlists
        FROM training
        GROUP BY id
    ), albums AS (
        SELECT playlist_source, catalog.album, count(*) AS entries
        FROM training JOIN catalog USING (id)
        GROUP BY ALL
    ), suggested AS (
        SELECT playlist_source, id
        FROM (SELECT DISTINCT playlist_source FROM tracks) CROSS JOIN catalog
        LEFT JOIN albums USING (playlist_source, album)
        ANTI JOIN training USING (playlist_source, id)
        QUALIFY row_number() OVER (
            PARTITION BY playlist_source ORDER BY entries DESC NULLS LAST, playlists DESC, id
        ) <= 10
    )
    SELECT count(*) FROM suggested JOIN held_out USING (playlist_source, id)
"""

BRUTE_FORCE_SUGGESTIONS_SQL = """
    WITH placed AS (
        SELECT playlist_source, id, count(*) AS weight FROM tracks GROUP BY ALL
    ), catalog AS (
        SELECT id, count(DISTINCT playlist_source) AS playlists,
            min(album_id) AS album, min(artist_id) AS artist, '' AS library
        FROM tracks
        GROUP BY id
    ), members AS (
        SELECT *, sum(playlists) OVER (PARTITION BY kind, pool) AS reach
        FROM (UNPIVOT catalog ON album, artist, library INTO NAME kind VALUE pool)
    ), tastes AS (
        SELECT playlist_source, kind, pool, count(*) AS held,
            sum((1 + ln(weight))::DECIMAL(12, 6)) AS liking
        FROM placed JOIN members USING (id)
        GROUP BY ALL
    ), mates AS (
        SELECT sum(if(kind = 'album' AND held > 1, held, 0)) AS by_album,
            greatest(by_album, sum(if(kind = 'artist' AND held > 1, held, 0))) AS explained,
            sum(if(kind = 'library', held, 0)) AS everything
        FROM tastes
    ), ways AS (
        SELECT unnest(['album', 'artist', 'library']) AS kind,
            (unnest([by_album, explained - by_album, everything - explained]) + 1)
                / (everything + 3) AS way
        FROM mates
    ), scores AS (
        SELECT playlist_source, id,
            sum((playlists * (way * liking / reach))::VARCHAR::DECIMAL(38, 20)) AS score
        FROM tastes JOIN members USING (kind, pool) JOIN ways USING (kind)
        ANTI JOIN placed USING (playlist_source, id)
        GROUP BY ALL
    )
    SELECT playlist_source,
        row_number() OVER (PARTITION BY playlist_source ORDER BY score DESC, id) AS rank, id
    FROM scores
    QUALIFY rank <= 10
"""


def paths(data_dir, *names):
    return [get_table_path(data_dir, name) for name in names]


def read_rows(data_dir, name):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def read_features(data_dir):
    return (
        pq.read_table(get_table_path(data_dir, "audio_features"))
        .to_pandas()
        .set_index("track_id")
    )


def pairwise_distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids[None], axis=2)


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(100):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


def logistic_regression_scores(features, labels, is_train):
    design_matrix = np.column_stack([np.ones(len(features)), features])
    x = design_matrix[is_train]
    y = labels[is_train]
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))
    return 1 / (1 + np.exp(-design_matrix @ coefficients))


def test_mood_cluster_cost_is_close_to_best_of_ten_k_means_runs(
    spark, sample_folder, output
):
    result = training.learn_mood_clusters(
        spark, *paths(sample_folder, "audio_features"), output
    )
    scores = read_features(sample_folder)[list(moods.SCORE_COLUMNS)].dropna()
    tracks = result.tracks.toPandas().set_index("track_id")
    assert sorted(tracks.index) == sorted(scores.index)

    tracks = tracks.loc[scores.index]
    points = scores.to_numpy()
    centroids = scores.groupby(tracks.cluster).mean().to_numpy()
    distances = pairwise_distances(points, centroids)
    assert np.allclose(
        tracks.distance, distances[np.arange(len(points)), tracks.cluster]
    )
    assert (distances.argmin(axis=1) == tracks.cluster).mean() > 0.97
    assert (tracks.distance**2).sum() < 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )
    saved_clusters = np.array(collect_sorted(result.clusters))
    assert np.allclose(
        saved_clusters,
        np.column_stack([range(8), np.bincount(tracks.cluster), centroids]),
    )


@pytest.mark.parametrize("levels", [[], [0.5], [0.1, 0.1, 0.9, None]])
def test_centroid_distances_are_zero_with_fewer_points_than_clusters(
    spark, tmp_path, output, levels
):
    rows = [
        {"track_id": str(n), **dict.fromkeys(moods.SCORE_COLUMNS, x)}
        for n, x in enumerate(levels)
    ]
    features_path = write_table(tmp_path, "audio_features", rows)
    tracks_df = training.learn_mood_clusters(spark, features_path, output).tracks
    assert collect_sorted(tracks_df, "distance") == [
        (0.0,) for level in levels if level
    ]


def test_favorite_scores_match_logistic_regression_fit_on_train_split(
    spark, sample_folder, output
):
    input_paths = paths(sample_folder, "tracks", "audio_features")
    result = training.learn_favorites(spark, *input_paths, output)
    tracks = result.scores.toPandas().set_index("id")
    entries = pq.read_table(input_paths[0]).to_pandas()
    predictors = read_features(sample_folder)[list(favorites.PREDICTORS)].dropna()
    assert set(tracks.index) == set(predictors.index) & set(entries.id)

    labels = tracks.index.isin(
        entries.id[entries.duplicated(["playlist_source", "id"])]
    )
    is_test = np.array([track_id[0].isdigit() for track_id in tracks.index])
    expected = logistic_regression_scores(
        predictors.loc[tracks.index], labels, ~is_test
    )
    assert (tracks.is_favorite == labels).all()
    assert ((tracks.split == "test") == is_test).all()
    assert np.allclose(tracks.score, expected, atol=1e-3)

    expected_auc = (
        expected[is_test & labels][:, None] > expected[is_test & ~labels]
    ).mean()
    assert result.quality.first().area_under_roc == pytest.approx(
        expected_auc, abs=1e-3
    )
    reloaded_model = training.load_favorite_model(spark, output)
    features_df = read_table(spark, sample_folder, "audio_features")
    rescored_df = features_df.select("track_id", reloaded_model.score())
    assert tracks.score.to_dict().items() <= dict(rescored_df.collect()).items()


@pytest.mark.parametrize(
    ("track_ids", "score"),
    [([], None), (["1"], 0.5), (["a", "b", "1"], 0), (["a", "a", "1"], 1)],
)
def test_favorite_model_handles_single_class_or_empty_training_set(
    spark, tmp_path, output, track_ids, score
):
    feature_rows = [
        {"track_id": t, **dict.fromkeys(favorites.PREDICTORS, ord(t) / 200)}
        for t in "ab1"
    ]
    entries_path = write_table(
        tmp_path, "tracks", [entry("p", track_id) for track_id in track_ids]
    )
    features_path = write_table(tmp_path, "audio_features", feature_rows)
    result = training.learn_favorites(spark, entries_path, features_path, output)
    assert dict(collect_sorted(result.scores, "id", "score")) == dict.fromkeys(
        track_ids, score
    )
    assert result.quality.first().area_under_roc is None


def test_estimates_cover_missing_and_held_out_tracks_and_are_in_range(
    spark, data_folder, output
):
    input_paths = paths(data_folder, "tracks", "audio_features", "artist_genres")
    predictions = training.estimate_missing_features(
        spark, *input_paths, output
    ).estimates.collect()
    all_ids = {row["id"] for row in read_rows(data_folder, "tracks")}
    ids_with_features = all_ids & set(read_features(data_folder).index)
    expected = [(track_id, "missing") for track_id in all_ids - ids_with_features]
    expected += [
        (track_id, "test") for track_id in ids_with_features if track_id[0].isdigit()
    ]
    assert sorted((row.id, row.split) for row in predictions) == sorted(expected)
    for row in predictions:
        assert 0 <= row.energy <= 1 and 0 <= row.valence <= 1 and row.tempo >= 0


def test_estimates_beat_artist_mean_baseline_without_data_leakage(
    spark, sample_folder, tmp_path
):
    entries_path, features_path, genres_path = paths(
        sample_folder, "tracks", "audio_features", "artist_genres"
    )
    result = training.estimate_missing_features(
        spark, entries_path, features_path, genres_path, f"{tmp_path}/a"
    )
    errors = result.errors.first()
    for target in estimates.TARGET_DEFAULTS:
        baseline_rmse = run_reference_sql(
            sample_folder, ARTIST_MEAN_ERROR_SQL.format(target)
        )[0][0].as_py()
        assert errors[f"{target}_rmse"] < baseline_rmse

    masked_rows = [
        (
            {**row, **dict.fromkeys(estimates.TARGET_DEFAULTS, 0.0)}
            if row["track_id"][0].isdigit()
            else row
        )
        for row in read_rows(sample_folder, "audio_features")
    ]
    features_path = write_table(tmp_path, "audio_features", masked_rows)
    masked_result = training.estimate_missing_features(
        spark, entries_path, features_path, genres_path, f"{tmp_path}/b"
    )
    assert_same_table(masked_result.estimates.toArrow(), result.estimates.toArrow())


def test_estimates_use_artist_genres_regardless_of_array_position(
    spark, tmp_path, output
):
    track_profiles = {
        f"t{n}": ("loud", 0.9) if n % 2 else ("quiet", 0.1) for n in range(40)
    }
    genre_rows = [
        {"artist_id": t, "genres": ["a common one", genre]}
        for t, (genre, _) in track_profiles.items()
    ]
    feature_rows = [
        {"track_id": t, "energy": energy} for t, (_, energy) in track_profiles.items()
    ]
    result = training.estimate_missing_features(
        spark,
        write_table(
            tmp_path, "tracks", [entry("p", t, artist_id=t) for t in track_profiles]
        ),
        write_table(tmp_path, "audio_features", feature_rows[2:]),
        write_table(tmp_path, "artist_genres", genre_rows),
        output,
    )
    (_, quiet_energy), (_, loud_energy) = collect_sorted(
        result.estimates, "id", "energy"
    )
    assert quiet_energy < 0.4 and loud_energy > 0.6


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rows = [
        ("test", is_favorite, 0.5 + step * 1e-9)
        for is_favorite, step in zip([False, True] * 2, [0, 1, 1, 2])
    ]
    scored_df = spark.createDataFrame(
        rows, "split STRING, is_favorite BOOLEAN, score DOUBLE"
    )
    assert collect_sorted(favorites.evaluate_holdout(scored_df)) == [(4, 2, 3.5 / 4)]


def test_suggestions_are_new_tracks_and_comparable_to_same_album_baseline(
    spark, data_folder, output
):
    def read_pairs(table):
        query = f"{TRAIN_TEST_SPLIT_SQL} SELECT playlist_source, id FROM {table}"
        return set(
            zip(
                *run_reference_sql(data_folder, query).to_pydict().values(), strict=True
            )
        )

    result = training.recommend_tracks(spark, *paths(data_folder, "tracks"), output)
    suggestions = collect_sorted(result.suggestions)
    held_out_pairs = read_pairs("held_out")
    train_pairs = read_pairs("training")
    train_tracks = {track for _, track in train_pairs}
    for playlist in {playlist for playlist, _ in train_pairs}:
        candidates = {
            track for track in train_tracks if (playlist, track) not in train_pairs
        }
        rank_by_track = {
            track: rank for source, rank, track, _ in suggestions if source == playlist
        }
        assert set(rank_by_track) <= candidates and list(
            rank_by_track.values()
        ) == list(range(1, min(len(candidates), 10) + 1))
    hits = [
        (playlist, track) in held_out_pairs for playlist, _, track, _ in suggestions
    ]
    assert hits == [is_hit for *_, is_hit in suggestions]
    assert result.quality.first()[:2] == (len(held_out_pairs), sum(hits))
    assert (
        sum(hits)
        >= 0.8 * run_reference_sql(data_folder, SAME_ALBUM_HITS_SQL)[0][0].as_py() - 2
    )


def get_verified_suggestions(spark, folder, playlists):
    """Assert all suggestions match brute-force scoring and return the tracks suggested for "mine"."""
    rows = [
        entry(playlist, track, album_id=album, artist_id=artist)
        for playlist, tracks in playlists.items()
        for track, album, artist in tracks
    ]
    interactions_df = recommendations.placements(
        spark.read.parquet(write_table(folder, "tracks", rows))
    )
    suggestions = sorted(
        collect_sorted(recommendations.generate_recommendations(interactions_df))
    )
    with duckdb.connect() as conn:
        conn.register("tracks", pq.read_table(get_table_path(str(folder), "tracks")))
        assert suggestions == sorted(conn.sql(BRUTE_FORCE_SUGGESTIONS_SQL).fetchall())
    return [track for playlist, _, track in suggestions if playlist == "mine"]


def test_suggestions_consider_every_album_and_artist_in_playlist(spark, tmp_path):
    popular_tracks, filler_tracks = (
        [(f"{prefix}{n}", f"album{n}", f"artist{n}") for n in range(12)]
        for prefix in ("hit", "filler")
    )
    seed_track = ("opener", "last", "last")
    expected_track = ("wanted", "last", "last")
    playlists = {
        "mine": [*popular_tracks, seed_track],
        "charts": popular_tracks,
        "other": [*popular_tracks, *filler_tracks, expected_track],
    }
    assert get_verified_suggestions(spark, tmp_path, playlists)[0] == "wanted"


def test_track_ranked_low_by_album_and_artist_ranks_first_on_combined_score(
    spark, tmp_path, as_on_a_cluster
):
    album_tracks = [
        (f"guest{n}", "sampler", f"artist{n}" if n else None) for n in range(15)
    ]
    artist_tracks = [
        (f"single{n}", f"album{n}" if n else None, "star") for n in range(15)
    ]
    playlists = {
        "mine": [*album_tracks[:2], *artist_tracks[:2]],
        "other": [*album_tracks, *artist_tracks, ("wanted", "sampler", "star")],
    }
    assert get_verified_suggestions(spark, tmp_path, playlists)[0] == "wanted"


def test_prunes_candidate_pools_that_cannot_reach_top_k(spark, tmp_path, monkeypatch):
    row_counts = []

    def materialize_and_count(df, *args, **kwargs):
        materialized_df = materialize(df, *args, **kwargs)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", materialize_and_count)
    tracks_by_artist = [
        [(f"song{a}-{n}", None, f"artist{a}") for n in range(20)] for a in range(30)
    ]
    playlists = {
        f"fan{n}" if n else "mine": tracks_by_artist[0][:10]
        + [tracks[n % 20] for tracks in tracks_by_artist[1:]]
        for n in range(40)
    }
    playlists |= {f"devoted{n}": tracks_by_artist[0] for n in range(40)}
    playlists["complete"] = [track for tracks in tracks_by_artist for track in tracks]
    suggestions = get_verified_suggestions(spark, tmp_path, playlists)
    assert suggestions == [track for track, *_ in tracks_by_artist[0][10:]]
    assert max(row_counts) <= sum(map(len, playlists.values()))


def test_suggestions_are_exact_with_skewed_tracks_and_inconsistent_metadata(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PLACES_PER_REQUEST", 4)
    rng = random.Random(0)

    def sample_album_and_artist():
        album, artist = (int(rng.paretovariate(0.5)) for _ in range(2))
        return f"album{album}" if album % 7 else None, (
            f"artist{artist}" if artist % 5 else None
        )

    catalog = [(f"song{n}", *sample_album_and_artist()) for n in range(300)]
    popularity = [1 / (n + 3) for n in range(len(catalog))]
    playlists = {
        f"list{n}": [
            ("hot", *sample_album_and_artist()),
            *rng.choices(catalog, popularity, k=rng.randrange(6)),
        ]
        for n in range(250)
    }
    playlists |= {f"cool{n}": rng.sample(catalog, 4) for n in range(20)}
    playlists["drifted"] = [
        (track, *sample_album_and_artist()) for track, *_ in catalog[:40]
    ]
    playlists["mine"] = rng.choices(catalog, k=300)
    assert len(get_verified_suggestions(spark, tmp_path, playlists)) == 10
