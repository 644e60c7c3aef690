"""Model-based jobs: sound clusters, skip prediction, recommendations and genre prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import learn
from encore.operators.listeners import listener_track_rollup
from encore.plans.model import ListeningModel


def audio_feature_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight sound clusters of played tracks by their seven 0-1 audio measures."""
    return learn.sound_clusters(ListeningModel(spark, source_dir).audio_features)


def skip_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skip probability of every play with a recorded skip flag; a random fifth is held out."""
    m = ListeningModel(spark, source_dir)
    return learn.skip_predictions(learn.skip_training_rows(m.local, m.catalog_features))


def skip_model_quality(spark: SparkSession, source_dir: str, first_held_out_year: int = 2024) -> DataFrame:
    """How well skips are predicted, per platform, on plays later than those that trained the model."""
    m = ListeningModel(spark, source_dir)
    return learn.skip_model_quality(learn.skip_training_rows(m.local, m.catalog_features),
                                    F.col("stream_year") >= first_held_out_year)


def _listened(m: ListeningModel, plays: DataFrame) -> DataFrame:
    """(username, track_id, ms_played) of the played tracks that have a current record."""
    return (listener_track_rollup(plays).select("username", "track_id", "ms_played")
            .join(m.catalog_tracks.select("track_id"), "track_id", "left_semi"))


def _candidates(m: ListeningModel) -> DataFrame:
    """Every catalogue track, with its audio measures where they are known."""
    return (m.catalog_tracks.select("track_id")
            .join(m.feature_current.select(F.col("id").alias("track_id"), *learn.MEASURES), "track_id", "left"))


def track_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten unplayed catalogue tracks per listener, from their listening time and the tracks' audio features."""
    m = ListeningModel(spark, source_dir)
    return learn.recommend_tracks(_listened(m, m.local), _candidates(m))


def recommendation_quality(spark: SparkSession, source_dir: str, first_held_out_year: int = 2024) -> DataFrame:
    """Per listener, how many newly heard tracks the recommendations named, next to naming the most popular ones."""
    m = ListeningModel(spark, source_dir)
    later = F.col("stream_year") >= first_held_out_year
    return learn.recommendation_quality(_listened(m, m.local.where(~later)), _listened(m, m.local.where(later)), _candidates(m))


def genre_from_audio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three predicted genres for artists without genres, from their audio profiles."""
    m = ListeningModel(spark, source_dir)
    return learn.predict_genres(m.artist_audio_features,
                                m.artist_genres.select("artist_id", "genre"))
