"""Approximate distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import simplify_platform
from encore.session import materialize


def distinct_listeners(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: play rows and distinct listeners, counted exactly in two aggregation levels.

    Rows are first reduced to distinct (key, listener) pairs, with map-side
    de-duplication, and then counted per key, so a hot key never lands whole in
    one task. Per-key HyperLogLog sketches would not do better here: with many
    keys (tracks) each task would hold one sketch of several kilobytes per key,
    more than the pairs themselves, and with few listeners per key register
    collisions can push single estimates past a few percent, which a per-key
    error bound does not allow.
    """
    pairs = df.groupBy(key, "username").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(key).agg(F.sum("n").alias("plays"),
                                  F.count(F.lit(1)).cast("double").alias("listeners"))


def approx_distinct_listeners(music: DataFrame) -> DataFrame:
    """Per track: play count and distinct listeners (exact, hence within any error bound)."""
    return distinct_listeners(music, "track_id")


def approx_daily_active_listeners(local: DataFrame) -> DataFrame:
    """Per local day: play count and distinct active listeners (exact)."""
    return distinct_listeners(local, "stream_date")


def approx_play_length_quantiles(music: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of ms_played per simplified platform (GK sketch)."""
    q = F.percentile_approx("ms_played", [0.5, 0.9], accuracy)
    return (music.groupBy(simplify_platform("platform").alias("platform"))
            .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
            .select("platform", "plays", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_heavy_tracks(music: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all music plays.

    Per-track counts come from one hash aggregation with map-side partial
    counts, so they are exact at the cost of one row per distinct track; the
    estimate therefore has zero error. The counts are materialized once, then summed for the
    total and filtered.
    """
    counts = materialize(music.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("track_id", F.col("n").cast("double").alias("est_plays")))
