"""The catalogue as it was when a play happened, and tracks that it holds under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalog import current_records
from encore.operators.recovery import name_key

#: Plays that one task groups by listener and track, so that its memory does not grow with the history.
TASK_PLAYS = 500_000


def popularity_when_heard(music: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per listener and track: its popularity at their first play, on average over their plays, and now.

    ``lookups`` has a row (id, fetched_at, popularity) for each time that a track was looked up. A play takes
    the latest lookup at or before it; before the first one there is none. Each track carries its
    few lookups in one row, so plays meet them in one join on the track and are never sorted.
    """
    history = (lookups.groupBy(F.col("id").alias("track_id"), F.col("fetched_at").alias("at")).agg(F.max("popularity").alias("popularity"))
               .groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("at", "popularity"))).alias("lookups")))
    heard = music.select("username", "track_id", F.to_timestamp("ts").alias("heard")).join(history, "track_id")
    before = F.filter("lookups", lambda x: x["at"] <= F.col("heard"))
    tasks = music.sparkSession.sparkContext.defaultParallelism + music.count() // TASK_PLAYS
    return (heard.select("username", "track_id", "heard", F.try_element_at(before, F.lit(-1))["popularity"].alias("popularity"),
                         F.element_at("lookups", -1)["popularity"].alias("latest"))
            .repartition(tasks, "username", "track_id").groupBy("username", "track_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.min_by("popularity", "heard").alias("first_popularity"),
                 F.avg("popularity").alias("mean_popularity"), F.max("latest").alias("latest_popularity")))


def songs(track_catalog: DataFrame, tolerance_ms: int = 5000) -> DataFrame:
    """(track_id, song_id) of every catalogue track; a song is named by the smallest id of its tracks.

    Tracks with one name and first artist are one song while, ordered by length, each is at most
    ``tolerance_ms`` longer than the one before. That is the same as linking all pairs so close
    and following the links. A track without a name or first artist is a song alone.
    """
    current = current_records(track_catalog.select(
        "id", "fetched_at", name_key("name").alias("name"), F.get("artists", F.lit(0))["id"].alias("artist"), "duration_ms"))
    named = current.where("name is not null and artist is not null")
    by_length = Window.partitionBy("name", "artist").orderBy("duration_ms", "id")
    gap = F.coalesce(F.col("duration_ms") - F.lag("duration_ms").over(by_length) > tolerance_ms, F.lit(False))
    numbered = named.withColumn("gap", gap.cast("int")).withColumn("part", F.sum("gap").over(by_length))
    linked = numbered.select(F.col("id").alias("track_id"), F.min("id").over(Window.partitionBy("name", "artist", "part")).alias("song_id"))
    alone = current.where("name is null or artist is null").select(F.col("id").alias("track_id"), F.col("id").alias("song_id"))
    return linked.unionByName(alone)


def song_listening_stats(track_stats: DataFrame, track_catalog: DataFrame) -> DataFrame:
    """Per played song: its tracks, those played, plays, listening time and first date over all of them."""
    return (songs(track_catalog).join(track_stats, "track_id", "left").groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("track_ids"), F.count("plays").alias("played_ids"), F.sum("plays").alias("plays"),
                 F.sum("ms_played").alias("ms_played"), F.min("discovery_date").alias("discovery_date"))
            .where("played_ids > 0"))
