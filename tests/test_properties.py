"""Properties of the model on random made-up plays over the golden catalogue."""

import random
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.model import ListeningModel
from tests.golden import _play

TRACK_IDS = ["t1", "t2", "t3", "t4", "t5"]
PLATFORMS = ["osx", "iOS (iPhone14,2)", "sonos_one", "samsung_tv", "Android", " Web Player "]

plays_strategy = st.lists(
    st.tuples(st.integers(0, 8 * 365 * 86400), st.sampled_from(TRACK_IDS),
              st.integers(0, 400000), st.sampled_from(PLATFORMS)),
    min_size=1, max_size=40)


def _to_rows(samples):
    base = 1514764800  # 2018-01-01T00:00:00Z
    rows = []
    for secs, track, ms, platform in samples:
        ts = datetime.fromtimestamp(base + secs, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(_play(ts, f"svc:track:{track}", ms, platform))
    return rows


def _model(spark, source, rows):
    return ListeningModel(spark, source, plays=spark.createDataFrame(rows, schemas.PLAYS))


def _total(df):
    return df.agg(F.sum("ms_played")).first()[0] or 0


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(samples=plays_strategy)
def test_totals_and_discovery_order(spark, golden_dir, samples):
    m = _model(spark, golden_dir, _to_rows(samples))
    played = _total(m.clean_history)
    assert _total(m.tracks) == played == _total(m.albums)
    assert _total(m.artists) >= played
    tracks = {r.track_id: r.discovery_date for r in m.tracks.collect()}
    for r in m.track_artists.join(m.artists.select("artist_id", "discovery_date"), "artist_id").collect():
        assert r.discovery_date <= tracks[r.track_id]
    for r in m.tracks.join(m.albums.select("album_id", F.col("discovery_date").alias("d")), "album_id").collect():
        assert r.d <= r.discovery_date


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(samples=plays_strategy, seed=st.integers(0, 1000))
def test_repeats_and_order_change_no_profile(spark, golden_dir, samples, seed):
    rows = _to_rows(samples)
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    a, b = _model(spark, golden_dir, rows), _model(spark, golden_dir, shuffled)
    for name in ("artist_audio_features", "album_audio_features", "audio_features"):
        assert sorted(map(tuple, getattr(a, name).collect())) == sorted(map(tuple, getattr(b, name).collect()))
    reordered = list(reversed(rows))
    c = _model(spark, golden_dir, reordered)
    for name in ("tracks", "artists", "albums", "clean_history"):
        assert sorted(map(tuple, getattr(a, name).collect())) == sorted(map(tuple, getattr(c, name).collect()))
