"""Audio features of played tracks and plain-mean audio profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import nan_to_null
from encore.schemas import AUDIO_FEATURES_COLUMNS, FEATURE_MEASURES


def audio_features_table(track_ids: DataFrame, feature_current: DataFrame) -> DataFrame:
    """Current feature record of every track in ``track_ids``, copied unchanged."""
    rec = feature_current.withColumnRenamed("id", "track_id")
    return track_ids.select("track_id").join(rec, "track_id", "inner").select(*AUDIO_FEATURES_COLUMNS)


def mean_measures(df: DataFrame, keys: list[str], measures: list[str] = FEATURE_MEASURES,
                  extra: list | None = None) -> DataFrame:
    """Plain mean of each measure per ``keys``, skipping null and NaN values."""
    aggs = list(extra or []) + [F.avg(nan_to_null(m)).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def artist_audio_features(track_artists: DataFrame, audio_features: DataFrame,
                          artists: DataFrame) -> DataFrame:
    """Per artist with a record, the mean profile over its credits of featured tracks."""
    pairs = (track_artists.join(audio_features, "track_id", "inner")
             .join(artists.select("artist_id"), "artist_id", "left_semi"))
    return mean_measures(pairs, ["artist_id"])


def album_audio_features(tracks: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Per album, the mean profile over its featured played tracks, each track once."""
    featured = (tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id")
                .join(audio_features, "track_id", "inner"))
    return mean_measures(featured, ["album_id"])
