"""The listening model as lazily composed DataFrames over one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import DEFAULT_TZ
from encore.operators import entities, profiles
from encore.operators.catalog import current_records, slim_album_records, slim_track_records
from encore.operators.history import clean_history, local_plays, raw_history
from encore.sources.tables import Sources, balance_scan


class ListeningModel:
    """Builds every analysis table from the plays and catalogue tables.

    Properties are plans, not data: nothing runs until an action. Shared
    sub-plans (the per-track aggregate, current records) are reused, and Spark
    reuses identical exchanges inside one query.
    """

    def __init__(self, spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ,
                 plays: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tz = tz
        self.src = Sources(spark, source_dir)
        self._plays = plays

    # history
    @cached_property
    def plays(self) -> DataFrame:
        """The play history: the folder's ``plays`` table unless other plays were given."""
        return balance_scan(self.src.plays if self._plays is None else self._plays)

    @cached_property
    def raw_history(self) -> DataFrame:
        return raw_history(self.plays)

    @cached_property
    def clean_history(self) -> DataFrame:
        return clean_history(self.plays, self.tz)

    @cached_property
    def local(self) -> DataFrame:
        """Music plays with track_id, username and local parts."""
        return local_plays(self.plays, self.tz)

    @cached_property
    def track_stats(self) -> DataFrame:
        return entities.track_listening_stats(self.local)

    # current catalogue records
    @cached_property
    def track_current(self) -> DataFrame:
        return current_records(slim_track_records(self.src.track_catalog))

    @cached_property
    def artist_current(self) -> DataFrame:
        return current_records(self.src.artist_catalog)

    @cached_property
    def album_current(self) -> DataFrame:
        return current_records(slim_album_records(self.src.album_catalog))

    @cached_property
    def feature_current(self) -> DataFrame:
        return current_records(self.src.feature_catalog)

    # Catalogue-side views. Joined to a per-listener rollup, which holds only
    # played tracks, they give the same rows as the played-track tables while
    # sparing a second pass over the play history.
    @cached_property
    def catalog_tracks(self) -> DataFrame:
        """Current track records: track_id, album_id, popularity, explicit, duration_ms."""
        return self.track_current.select(
            F.col("id").alias("track_id"), F.col("album.id").alias("album_id"), "popularity",
            "explicit", "duration_ms")

    @cached_property
    def catalog_credits(self) -> DataFrame:
        """(track_id, artist_id) per credit of every current track record; null ids skipped."""
        return (self.track_current.select(F.col("id").alias("track_id"),
                                          F.explode("artists.id").alias("artist_id"))
                .where(F.col("artist_id").isNotNull()))

    @cached_property
    def catalog_genres(self) -> DataFrame:
        """(artist_id, genre) per genre element of every current artist record."""
        return (self.artist_current.select(F.col("id").alias("artist_id"),
                                           F.explode("genres").alias("genre"))
                .where(F.col("genre").isNotNull()))

    @cached_property
    def catalog_features(self) -> DataFrame:
        """Current feature records of tracks that have a current track record."""
        return (self.feature_current.withColumnRenamed("id", "track_id")
                .join(self.track_current.select(F.col("id").alias("track_id")), "track_id", "left_semi"))

    # entities
    @cached_property
    def played(self) -> DataFrame:
        """Played tracks with a record: stats, record fields and the artists list."""
        return entities.played_tracks(self.track_stats, self.track_current)

    @cached_property
    def tracks(self) -> DataFrame:
        return entities.tracks_table(self.played)

    @cached_property
    def track_artists(self) -> DataFrame:
        return entities.track_artists(self.played)

    @cached_property
    def artists_with_genres(self) -> DataFrame:
        return entities.artists_table(self.played, self.artist_current)

    @cached_property
    def artists(self) -> DataFrame:
        return self.artists_with_genres.select(*entities.ARTIST_COLUMNS)

    @cached_property
    def artist_genres(self) -> DataFrame:
        return entities.artist_genres(self.artists_with_genres)

    @cached_property
    def albums_with_artists(self) -> DataFrame:
        return entities.albums_table(self.played, self.album_current)

    @cached_property
    def albums(self) -> DataFrame:
        return self.albums_with_artists.select(*entities.ALBUM_COLUMNS)

    @cached_property
    def album_artists(self) -> DataFrame:
        return entities.album_artists(self.albums_with_artists)

    # profiles
    @cached_property
    def audio_features(self) -> DataFrame:
        return profiles.audio_features_table(self.played, self.feature_current)

    @cached_property
    def artist_audio_features(self) -> DataFrame:
        return profiles.artist_audio_features(self.track_artists, self.audio_features,
                                              self.artists)

    @cached_property
    def album_audio_features(self) -> DataFrame:
        return profiles.album_audio_features(self.tracks, self.audio_features)
