"""Playlists from a finely cut space equal those of a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import playlists
from encore.plans import listening, listening_sql
from tests.oracle import assert_same, duck


def test_small_cells_lose_nothing(spark, data_dir, monkeypatch):
    monkeypatch.setattr(playlists, "CELL_TRACKS", 2)
    source = f"{data_dir}/sf0.01"
    assert_same(listening.listener_feature_playlists(spark, source), duck(source), listening_sql.LISTENER_FEATURE_PLAYLISTS_SQL)


@pytest.mark.parametrize("k", [3, 5000])
def test_far_cells_are_skipped_and_heavy_listeners_served(spark, monkeypatch, k):
    # Made-up tracks on a plane; listener 1 has played everything near them, listener 2 nothing.
    monkeypatch.setattr(playlists, "CELL_TRACKS", 10)
    points = np.random.default_rng(4).normal(size=(2000, 2))
    tracks = spark.createDataFrame([(f"t{i:04d}", *map(float, p)) for i, p in enumerate(points)], "track_id string, x double, y double")
    near = np.flatnonzero(np.hypot(*points.T) < 0.8)
    played = spark.createDataFrame([("1", f"t{i:04d}") for i in near], "username string, track_id string")
    profiles = spark.createDataFrame([("1", 0.0, 0.0), ("2", 3.0, 3.0)], "username string, x double, y double")
    got = playlists.nearest_unplayed(tracks, ["x", "y"], profiles, played, k).orderBy("username", "rank").collect()
    for name, at, gone in (("1", (0, 0), set(near.tolist())), ("2", (3, 3), set())):
        order = [i for i in np.argsort(np.hypot(*(points - at).T)).tolist() if i not in gone][:k]
        assert [r.track_id for r in got if r.username == name] == [f"t{i:04d}" for i in order]


def test_constant_and_missing_measures(spark):
    rows = [("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", None, 5.0), ("d", float("nan"), 5.0)]
    got, kept = playlists.standardised(spark.createDataFrame(rows, "track_id string, x double, y double"), ["x", "y"])
    assert kept == ["x"] and {r.track_id: r.x for r in got.collect()} == {"a": -1.0, "b": 1.0}
    assert playlists.standardised(got.where(F.lit(False)), ["x"])[1] == []


@pytest.mark.parametrize("nearness", [playlists.Distance, playlists.Product])
def test_listeners_meet_few_tracks_and_lose_none(spark, monkeypatch, nearness):
    # Made-up tracks on a plane, a fifth of them at one place. The listeners have played many tracks, none of them near.
    monkeypatch.setattr(playlists, "CELL_TRACKS", 10)
    monkeypatch.setattr(playlists, "GROUP_TRACKS", 50)
    monkeypatch.setattr(playlists, "GROUP_LISTENERS", 7)
    compared = spark.sparkContext.accumulator(0)

    class Counted(nearness):
        @staticmethod
        def of(at, points):
            compared.add(np.atleast_2d(at).shape[0] * len(points))
            return nearness.of(at, points)

    points = np.random.default_rng(5).normal(size=(4000, 2))
    points[:800] = 0.1
    places = np.random.default_rng(6).normal(size=(30, 2)) * 0.2 + [1, 1]
    tracks = spark.createDataFrame([(f"t{i:04d}", *map(float, p)) for i, p in enumerate(points)], "track_id string, x double, y double")
    far = np.flatnonzero(points.sum(axis=1) < -1)
    played = spark.createDataFrame([(f"u{u}", f"t{i:04d}") for u in range(30) for i in far], "username string, track_id string")
    profiles = spark.createDataFrame([(f"u{u}", *map(float, p)) for u, p in enumerate(places)], "username string, x double, y double")
    got = playlists.nearest_unplayed(tracks, ["x", "y"], profiles, played, 5, Counted).collect()
    for u, at in enumerate(places):
        order = [i for i in np.argsort(nearness.of(at, points), kind="stable").tolist() if i not in set(far.tolist())][:5]
        assert [r.track_id for r in sorted(got, key=lambda r: r.rank) if r.username == f"u{u}"] == [f"t{i:04d}" for i in order]
    assert 0 < compared.value < 0.2 * 30 * 4000


def test_listeners_are_sent_to_areas_not_to_every_cell(spark, monkeypatch):
    # Made-up tracks in so many dimensions that each listener has to look into most cells.
    monkeypatch.setattr(playlists, "CELL_TRACKS", 5)
    monkeypatch.setattr(playlists, "AREA_TRACKS", 1000)
    monkeypatch.setattr(playlists, "ROWS", 7)
    monkeypatch.setattr(playlists, "PAIRS", 100)
    stored, store = [], playlists.materialize
    monkeypatch.setattr(playlists, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    names = [f"x{i}" for i in range(8)]
    points, places = np.random.default_rng(7).normal(size=(2000, 8)), np.random.default_rng(8).normal(size=(20, 8))
    tracks = spark.createDataFrame([(f"t{i:04d}", *map(float, p)) for i, p in enumerate(points)], ["track_id", *names])
    profiles = spark.createDataFrame([(f"u{u}", *map(float, p)) for u, p in enumerate(places)], ["username", *names])
    played = spark.createDataFrame([(f"u{u}", f"t{i:04d}") for u in range(20) for i in range(u, 2000, 3)], "username string, track_id string")
    got = playlists.nearest_unplayed(tracks, names, profiles, played, 50, playlists.Product).collect()
    for u, at in enumerate(places):
        order = [i for i in np.argsort(playlists.Product.of(at, points), kind="stable").tolist() if i < u or (i - u) % 3][:50]
        assert [r.track_id for r in sorted(got, key=lambda r: r.rank) if r.username == f"u{u}"] == [f"t{i:04d}" for i in order]
    visits = [df for df in stored if {"reach", "own"} <= set(df.columns)]
    assert visits[-1].count() <= 20 * 3
