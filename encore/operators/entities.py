"""Tracks, artists and albums with listening time and first-heard dates.

Listening time and first dates are aggregated per track before any join
(eager aggregation): the play log is reduced to one row per track, and the
artist and album figures are rolled up from those rows. Sum and min decompose
and the track rows are unique per id, so this equals joining every play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import last_image_url, release_parts

TRACK_COLUMNS = ["name", "album_id", "popularity", "disc_number", "track_number", "track_id",
                 "explicit", "external_urls", "duration_ms", "discovery_date", "ms_played"]
ARTIST_COLUMNS = ["name", "popularity", "artist_id", "external_urls", "followers",
                  "discovery_date", "ms_played"]
ALBUM_COLUMNS = ["name", "type", "num_tracks", "album_id", "external_urls", "popularity",
                 "images", "release_date", "release_date_precision", "discovery_date",
                 "release_year", "release_month", "release_day", "ms_played"]


def track_listening_stats(local: DataFrame) -> DataFrame:
    """Per track id of music plays: total ms, play count and first local date."""
    return local.groupBy("track_id").agg(
        F.sum("ms_played").alias("ms_played"),
        F.count(F.lit(1)).alias("plays"),
        F.min("stream_date").alias("discovery_date"),
    )


def played_tracks(stats: DataFrame, track_current: DataFrame) -> DataFrame:
    """Track stats joined to the current track record; keeps the artists list.

    Played ids without a record drop out, and unplayed catalogue tracks never join.
    """
    rec = track_current.select(
        F.col("id").alias("track_id"), "name", F.col("album.id").alias("album_id"),
        "popularity", "disc_number", "track_number", "explicit",
        F.col("external_urls.web").alias("external_urls"), "duration_ms", "artists")
    return stats.join(rec, "track_id", "inner")


def tracks_table(played: DataFrame) -> DataFrame:
    return played.select(*TRACK_COLUMNS)


def credits(played: DataFrame, *carry: str) -> DataFrame:
    """One row per artist credit of each played track (null ids skipped), plus ``carry`` columns."""
    return (played.select("track_id", *carry, F.explode("artists.id").alias("artist_id"))
            .where(F.col("artist_id").isNotNull()))


def track_artists(played: DataFrame) -> DataFrame:
    return credits(played).select("track_id", "artist_id")


def artist_rollup(played: DataFrame) -> DataFrame:
    """Full-credit ms and first date per credited artist, doubled credits counted twice."""
    return credits(played, "ms_played", "discovery_date").groupBy("artist_id").agg(
        F.sum("ms_played").alias("ms_played"), F.min("discovery_date").alias("discovery_date"))


def artists_table(played: DataFrame, artist_current: DataFrame) -> DataFrame:
    return artist_rows(artist_rollup(played), artist_current)


def artist_rows(rollup: DataFrame, artist_current: DataFrame) -> DataFrame:
    """The artists table, with genres, from each artist's listening time and first date."""
    rec = artist_current.select(
        F.col("id").alias("artist_id"), "name", "popularity",
        F.col("external_urls.web").alias("external_urls"),
        F.col("followers.total").alias("followers"), "genres")
    return rollup.join(rec, "artist_id", "inner").select(*ARTIST_COLUMNS, "genres")


def artist_genres(artists_with_genres: DataFrame) -> DataFrame:
    """One row per genre element of each artist's current record; null elements skipped."""
    return (artists_with_genres.select("artist_id", F.explode("genres").alias("genre"))
            .where(F.col("genre").isNotNull()))


def album_rollup(played: DataFrame) -> DataFrame:
    return (played.where(F.col("album_id").isNotNull()).groupBy("album_id")
            .agg(F.sum("ms_played").alias("ms_played"),
                 F.min("discovery_date").alias("discovery_date")))


def albums_table(played: DataFrame, album_current: DataFrame) -> DataFrame:
    parts = release_parts("release_date", "release_date_precision")
    rec = album_current.select(
        F.col("id").alias("album_id"), "name", F.col("album_type").alias("type"),
        F.col("total_tracks").alias("num_tracks"),
        F.col("external_urls.web").alias("external_urls"), "popularity",
        last_image_url("images").alias("images"), "release_date", "release_date_precision",
        *[v.alias(k) for k, v in parts.items()], "artists")
    return album_rollup(played).join(rec, "album_id", "inner").select(*ALBUM_COLUMNS, "artists")


def album_artists(albums_with_artists: DataFrame) -> DataFrame:
    return (albums_with_artists.select("album_id", F.explode("artists.id").alias("artist_id"))
            .where(F.col("artist_id").isNotNull()))
