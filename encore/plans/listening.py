"""Listening reports, recaps and charts over one source folder.

Each job takes ``(spark, source_dir)`` and returns a DataFrame; nothing is
written. Per-listener figures use the New York local calendar, like the
clean history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx, catalog_history, concurrency, listeners, overlap, playlists, recaps, recovery, sessions
from encore.operators.entities import track_listening_stats as track_stats_op
from encore.operators.history import music_plays
from encore.plans.model import ListeningModel
from encore.schemas import FEATURE_MEASURES

MOOD = ["energy", "valence", "danceability", "tempo"]


def _m(spark: SparkSession, source_dir: str) -> ListeningModel:
    return ListeningModel(spark, source_dir)


def track_listening_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per played track id: total ms, play count and first New York date, no catalogue needed."""
    return track_stats_op(_m(spark, source_dir).local)


def listener_track_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, track): ms, plays, first and last local play date."""
    return listeners.listener_track_stats(_m(spark, source_dir).local)


def listener_artist_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, credited artist): full-credit ms, (play, credit) pairs, first date."""
    m = _m(spark, source_dir)
    return listeners.listener_artist_stats(m.local, m.catalog_credits)


def listener_album_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, album): ms, distinct tracks played and first date."""
    m = _m(spark, source_dir)
    return listeners.listener_album_stats(m.local, m.catalog_tracks)


def genre_listening_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre: full-credit listening time of its artists and how many artists carry it."""
    m = _m(spark, source_dir)
    return recaps.genre_listening_time(m.artists, m.artist_genres)


def monthly_top_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's five most-listened tracks per local month."""
    return recaps.monthly_top_tracks(_m(spark, source_dir).local)


def monthly_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's five most-listened artists per local month (full credit)."""
    m = _m(spark, source_dir)
    return recaps.monthly_top_artists(m.local, m.catalog_credits)


def monthly_top_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's five most-listened albums per local month."""
    m = _m(spark, source_dir)
    return recaps.monthly_top_albums(m.local, m.catalog_tracks)


def monthly_top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's three most-listened genres per local month."""
    m = _m(spark, source_dir)
    return recaps.monthly_top_genres(m.local, m.catalog_credits, m.catalog_genres)


def yearly_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, local year): totals, distinct tracks and artists, new tracks, top picks."""
    m = _m(spark, source_dir)
    return recaps.yearly_recap(m.local, m.catalog_credits)


def album_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, album): tracks played through and complete album listens."""
    m = _m(spark, source_dir)
    return recaps.album_completion(m.local, m.track_current, m.album_current)


def feature_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty played tracks nearest the target profile in standardised feature space."""
    return recaps.feature_playlist(_m(spark, source_dir).audio_features)


def duplicate_plays_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: stored rows, distinct plays, repeated rows and the time repeats add."""
    return listeners.duplicate_plays_report(_m(spark, source_dir).plays)


def platform_listening_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (local year, simplified platform): time, plays and share of the year."""
    return listeners.platform_listening_share(_m(spark, source_dir).local)


def platform_mapping_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw platform text, its simplified name, plays and listeners."""
    return listeners.platform_mapping_report(music_plays(_m(spark, source_dir).plays))


def listener_audio_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: plain mean profile of the distinct featured tracks they played."""
    m = _m(spark, source_dir)
    return listeners.listener_audio_profile(m.local, m.catalog_features, FEATURE_MEASURES)


def discovery_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, local month): tracks and artists heard for the first time."""
    m = _m(spark, source_dir)
    return listeners.discovery_timeline(m.local, m.catalog_credits)


def genre_audio_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre: mean energy, valence, danceability and tempo of its featured tracks."""
    m = _m(spark, source_dir)
    return recaps.genre_audio_profile(m.track_artists, m.artist_genres, m.audio_features)


def weekly_top_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global weekly chart: top fifty tracks by counted streams per local week."""
    return recaps.weekly_top_tracks(_m(spark, source_dir).local)


def skip_rate_by_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: plays, plays with a known skip flag, skips and the skip rate."""
    return listeners.skip_rate_by_track(music_plays(_m(spark, source_dir).plays))


def listening_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening by local weekday (Monday 1) and hour of play end."""
    return listeners.listening_clock(_m(spark, source_dir).local)


def daily_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, local day): ms, plays and distinct tracks."""
    return listeners.daily_listening(_m(spark, source_dir).local)


def listening_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listener sessions split by more than thirty minutes of silence."""
    return sessions.listening_sessions(music_plays(_m(spark, source_dir).plays))


def session_platform_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener session: time and plays on each simplified platform, and its share."""
    return sessions.session_platform_mix(music_plays(_m(spark, source_dir).plays))


def listening_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: active days and the longest run of consecutive active days."""
    return listeners.listening_streaks(_m(spark, source_dir).local)


def release_decade_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening time by release decade of the played albums."""
    m = _m(spark, source_dir)
    return recaps.release_decade_listening(m.played, m.albums)


def country_listening_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (connection country, local year): ms, plays and distinct listeners."""
    return listeners.country_listening_time(_m(spark, source_dir).local)


def listener_mainstream_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: time-weighted mean track popularity and explicit share."""
    m = _m(spark, source_dir)
    return listeners.listener_mainstream_score(m.local, m.catalog_tracks)


def monthly_mood_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, local month): time-weighted mean energy, valence, danceability, tempo."""
    m = _m(spark, source_dir)
    return listeners.monthly_mood_profile(m.local, m.catalog_features, MOOD)


def genre_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, genre): first local date and time spent."""
    m = _m(spark, source_dir)
    return listeners.genre_discovery(m.local, m.catalog_credits, m.catalog_genres)


def listener_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners per first-play month still active k months later."""
    return listeners.listener_cohort_retention(_m(spark, source_dir).local)


def approx_distinct_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: exact plays and estimated distinct listeners."""
    return approx.approx_distinct_listeners(music_plays(_m(spark, source_dir).plays))


def approx_daily_active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day: exact plays and estimated distinct listeners."""
    return approx.approx_daily_active_listeners(_m(spark, source_dir).local)


def approx_play_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per simplified platform: plays and approximate median and p90 play length."""
    return approx.approx_play_length_quantiles(music_plays(_m(spark, source_dir).plays))


def approx_heavy_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks holding at least one percent of all music plays."""
    return approx.approx_heavy_tracks(music_plays(_m(spark, source_dir).plays))


def listener_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener, the ten listeners whose played-artist sets overlap most (Jaccard)."""
    m = _m(spark, source_dir)
    return overlap.listener_similarity(m.local, m.catalog_credits)


def track_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track, the ten tracks most often played by the same listener on the same local day."""
    return overlap.track_cooccurrence(_m(spark, source_dir).local)


def artist_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist, the ten artists most often heard by the same listener on the same local day."""
    m = _m(spark, source_dir)
    return overlap.artist_cooccurrence(m.local, m.catalog_credits)


def listener_genre_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (listener, local year): how evenly the listening time spreads over genres (entropy)."""
    m = _m(spark, source_dir)
    return recaps.listener_genre_diversity(m.local, m.catalog_credits, m.catalog_genres)


def simultaneous_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """When an account was in use twice at once: spans in which its plays overlap."""
    return concurrency.simultaneous_plays(_m(spark, source_dir).plays)


def recover_unresolved_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays without a catalogue record, matched to catalogue tracks by their printed names."""
    m = _m(spark, source_dir)
    return recovery.recover_unresolved_plays(music_plays(m.plays), m.src.track_catalog)


def listener_feature_playlists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener, the fifty unplayed catalogue tracks that sound most like what they listen to."""
    m = _m(spark, source_dir)
    listened = music_plays(m.plays).groupBy("username", "track_id").agg(F.sum("ms_played").alias("ms_played"))
    return playlists.listener_feature_playlists(listened, m.catalog_features)


def song_listening_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening time per song, over all the track ids that the catalogue holds it under."""
    m = _m(spark, source_dir)
    return catalog_history.song_listening_stats(m.track_stats, m.src.track_catalog)
