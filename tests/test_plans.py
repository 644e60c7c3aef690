"""Plan shapes: no cartesian products, no Python rows in report plans, no shuffle in cleaning."""

import pytest

from encore.operators.history import clean_history
from encore.plans import ingest, listening, tables
from encore.sources.tables import read_source

REPORTS = [
    "track_listening_stats", "listener_track_stats", "listener_artist_stats", "listener_album_stats",
    "genre_listening_time", "monthly_top_tracks", "monthly_top_artists", "monthly_top_genres",
    "yearly_recap", "album_completion", "duplicate_plays_report", "platform_listening_share",
    "platform_mapping_report", "listener_audio_profile", "discovery_timeline", "genre_audio_profile",
    "weekly_top_tracks", "skip_rate_by_track", "listening_clock", "daily_listening",
    "listening_sessions", "listening_streaks", "release_decade_listening", "country_listening_time",
    "listener_mainstream_score", "monthly_mood_profile", "genre_discovery",
    "approx_distinct_listeners", "approx_daily_active_listeners", "approx_play_length_quantiles",
]
INGEST = ["export_ingest_audit", "append_new_exports", "decode_catalog_responses",
          "resume_lookup_keys", "unresolved_keys", "catalog_coverage"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [getattr(listening, n) for n in REPORTS]
                         + [getattr(ingest, n) for n in INGEST], ids=REPORTS + INGEST)
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_model_tables_plans(spark, data_dir):
    from encore.plans.model import ListeningModel
    m = ListeningModel(spark, f"{data_dir}/sf0.01")
    for df in (m.tracks, m.artists, m.albums, m.audio_features, m.artist_audio_features,
               m.album_audio_features, m.track_artists, m.artist_genres, m.album_artists):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "EvalPython" not in plan


def test_cleaning_needs_no_shuffle_and_prunes(spark, data_dir):
    plays = read_source(spark, f"{data_dir}/sf0.01", "plays")
    plan = _plan(clean_history(plays))
    assert "Exchange" not in plan
    reduced = _plan(listening.track_listening_stats(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(track_uri)]" in reduced
    assert "ReadSchema: struct<ts:string,ms_played:bigint,track_uri:string>" in reduced


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(listening.monthly_top_tracks(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan
