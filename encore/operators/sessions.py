"""Listening sessions: runs of plays separated by more than a silence gap.

A listener's plays are never gathered into one task. Plays are windowed per
(listener, UTC day); each day learns the last play time of the listener's
previous active day and the latest session start before it from a small
per-day table, whose window over a listener holds one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import is_valid_ts, play_instant, simplify_platform
from encore.session import materialize

DAY = 86400


def play_epoch(ts: str = "ts") -> F.Column:
    """Epoch seconds of a play's end; a malformed ts fails the job."""
    return F.when(is_valid_ts(ts), play_instant(ts).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("malformed or null play ts: "), F.coalesce(F.col(ts), F.lit("null")))))


def assign_sessions(plays: DataFrame, gap: int = 1800, key: str = "username",
                    epoch: str = "epoch") -> DataFrame:
    """Add ``session_start`` (epoch seconds) to each row of ``plays``.

    A session starts at a listener's first play and wherever ``epoch`` exceeds
    the previous play's by more than ``gap``; equal times share a session.
    """
    t = plays.withColumn("_day", F.floor(F.col(epoch) / DAY))
    days = (t.groupBy(key, "_day").agg(F.max(epoch).alias("_last"))
            .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")))
            .select(key, "_day", "_prev_last"))
    w = Window.partitionBy(key, "_day").orderBy(epoch)
    prev = F.coalesce(F.lag(epoch).over(w), F.col("_prev_last"))
    # Flags feed both the day-level carry and the final assignment; sort them once.
    flagged = materialize(
        t.join(days, [key, "_day"])
        .withColumn("_start", F.when(prev.isNull() | (F.col(epoch) - prev > gap), F.col(epoch)))
        .withColumn("_run", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    carried = (flagged.groupBy(key, "_day").agg(F.max("_start").alias("_day_start"))
               .withColumn("_carry", F.max("_day_start").over(
                   Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)))
               .select(key, "_day", "_carry"))
    return (flagged.join(carried, [key, "_day"])
            .withColumn("session_start", F.coalesce("_run", "_carry"))
            .drop("_day", "_prev_last", "_start", "_run", "_carry"))


def listening_sessions(music: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per listener session: bounds as UTC instants, plays, ms and distinct tracks."""
    rows = music.select("username", "track_id", "ms_played", play_epoch("ts").alias("epoch"))
    return (assign_sessions(rows, gap)
            .groupBy("username", "session_start")
            .agg(F.max("epoch").alias("_end"), F.count(F.lit(1)).alias("plays"),
                 F.sum("ms_played").alias("ms_played"), F.countDistinct("track_id").alias("tracks"))
            .select("username", F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds("_end").alias("session_end"), "plays", "ms_played", "tracks"))


def session_platform_mix(music: DataFrame, gap: int = 1800) -> DataFrame:
    """Per listener session and simplified platform: plays, listening time and share of the session.

    Sessions are those of :func:`listening_sessions`; the share is the
    platform's ms over the session's ms, null when the session has no time.
    """
    rows = music.select("username", "ms_played", simplify_platform("platform").alias("platform"),
                        play_epoch("ts").alias("epoch"))
    per = (assign_sessions(rows, gap)
           .groupBy("username", "session_start", "platform")
           .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played")))
    total = F.sum("ms_played").over(Window.partitionBy("username", "session_start"))
    return per.select("username", F.timestamp_seconds("session_start").alias("session_start"),
                      "platform", "plays", "ms_played",
                      F.when(total != 0, F.col("ms_played") / total).alias("share"))
