"""Listening reports against per-play DuckDB SQL."""

import pytest

from encore.plans import listening as jobs
from encore.plans import listening_sql as sql
from tests.oracle import assert_same, duck

NAMES = [
    "track_listening_stats", "listener_track_stats", "listener_artist_stats",
    "listener_album_stats", "genre_listening_time", "monthly_top_tracks", "monthly_top_artists",
    "monthly_top_genres", "yearly_recap", "album_completion", "duplicate_plays_report",
    "platform_listening_share", "platform_mapping_report", "listener_audio_profile",
    "discovery_timeline", "genre_audio_profile", "weekly_top_tracks", "skip_rate_by_track",
    "listening_clock", "daily_listening", "listening_sessions", "listening_streaks",
    "release_decade_listening", "country_listening_time", "listener_mainstream_score",
    "monthly_mood_profile", "genre_discovery", "listener_cohort_retention", "feature_playlist",
    "listener_similarity", "track_cooccurrence", "monthly_top_albums", "artist_cooccurrence",
    "session_platform_mix", "listener_genre_diversity", "simultaneous_plays", "recover_unresolved_plays",
    "listener_feature_playlists", "song_listening_stats",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_dir, scale, name):
    source = f"{data_dir}/{scale}"
    query = getattr(sql, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, source), duck(source), query)
