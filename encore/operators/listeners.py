"""Per-listener listening statistics.

Plays are first reduced to one row per (listener, track[, period]); artist,
album and genre figures are rolled up from those rows through the credit and
genre bridges. A hot track or listener is therefore reduced by map-side
partial aggregation before any join or shuffle on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import nan_to_null, simplify_platform
from encore.session import materialize


def listener_track_rollup(local: DataFrame, *period: str) -> DataFrame:
    """(username, *period, track_id) -> ms_played, plays, first and last local date."""
    return local.groupBy("username", *period, "track_id").agg(
        F.sum("ms_played").alias("ms_played"),
        F.count(F.lit(1)).alias("plays"),
        F.min("stream_date").alias("discovery_date"),
        F.max("stream_date").alias("last_date"),
    )


def listener_track_stats(local: DataFrame) -> DataFrame:
    return listener_track_rollup(local).select(
        "username", "track_id", "ms_played", "plays", "discovery_date", "last_date")


def listener_artist_stats(local: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Full credit per (listener, artist): each credit row of a track takes the whole play."""
    return (listener_track_rollup(local).join(track_artists, "track_id", "inner")
            .groupBy("username", "artist_id")
            .agg(F.sum("ms_played").alias("ms_played"), F.sum("plays").alias("plays"),
                 F.min("discovery_date").alias("discovery_date")))


def listener_album_stats(local: DataFrame, tracks: DataFrame) -> DataFrame:
    albums = tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id")
    return (listener_track_rollup(local).join(albums, "track_id", "inner")
            .groupBy("username", "album_id")
            .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("tracks"),
                 F.min("discovery_date").alias("discovery_date")))


def daily_listening(local: DataFrame) -> DataFrame:
    return local.groupBy("username", "stream_date").agg(
        F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays"),
        F.countDistinct("track_id").alias("tracks"))


def listening_streaks(local: DataFrame) -> DataFrame:
    """Longest run of consecutive active local days per listener (earliest on ties).

    Days are made distinct first, so a listener's window holds at most one row
    per calendar day whatever their play volume.
    """
    days = local.select("username", "stream_date").distinct()
    w = Window.partitionBy("username").orderBy("stream_date")
    runs = (days.withColumn("_grp", F.date_sub("stream_date", F.row_number().over(w).cast("int")))
            .groupBy("username", "_grp")
            .agg(F.count(F.lit(1)).alias("len"), F.min("stream_date").alias("start"),
                 F.max("stream_date").alias("end")))
    best = F.min(F.struct((-F.col("len")).alias("neg"), F.col("start"), F.col("end")))
    return (runs.groupBy("username")
            .agg(F.sum("len").alias("active_days"), best.alias("_b"))
            .select("username", "active_days", (-F.col("_b.neg")).alias("longest_streak"),
                    F.col("_b.start").alias("streak_start"), F.col("_b.end").alias("streak_end")))


def listener_mainstream_score(local: DataFrame, tracks: DataFrame) -> DataFrame:
    rec = tracks.select("track_id", "popularity", "explicit")
    ut = listener_track_rollup(local).join(rec, "track_id", "inner")
    agg = ut.groupBy("username").agg(
        F.sum("ms_played").alias("weighted_ms"),
        F.sum(F.col("ms_played") * F.col("popularity")).alias("_pop"),
        F.sum(F.when(F.col("explicit"), F.col("ms_played")).otherwise(F.lit(0))).alias("_exp"))
    w = F.col("weighted_ms")
    return agg.select(
        "username", "weighted_ms",
        F.when(w != 0, F.col("_pop") / w).alias("mean_popularity"),
        F.when(w != 0, F.col("_exp") / w).alias("explicit_share"))


def listener_audio_profile(local: DataFrame, audio_features: DataFrame,
                           measures: list[str]) -> DataFrame:
    pairs = local.select("username", "track_id").distinct().join(audio_features, "track_id")
    return pairs.groupBy("username").agg(
        F.count(F.lit(1)).alias("tracks"), *[F.avg(nan_to_null(m)).alias(m) for m in measures])


def monthly_mood_profile(local: DataFrame, audio_features: DataFrame,
                         measures: list[str]) -> DataFrame:
    """Listening-time-weighted means per (listener, local month), each measure on its own weights."""
    month = ["stream_year", "stream_month"]
    ut = listener_track_rollup(local, *month).join(audio_features, "track_id", "inner")
    aggs = [F.sum("ms_played").alias("ms_played")]
    for m in measures:
        v = nan_to_null(m)
        aggs += [F.sum(F.when(v.isNotNull(), F.col("ms_played") * v)).alias(f"_n_{m}"),
                 F.sum(F.when(v.isNotNull(), F.col("ms_played"))).alias(f"_d_{m}")]
    g = ut.groupBy("username", *month).agg(*aggs)
    return g.select("username", *month, "ms_played", *[
        F.when(F.col(f"_d_{m}") != 0, F.col(f"_n_{m}") / F.col(f"_d_{m}")).alias(m)
        for m in measures])


def discovery_timeline(local: DataFrame, track_artists: DataFrame) -> DataFrame:
    """New tracks and artists per (listener, local month of first play)."""
    first_tracks = materialize(listener_track_rollup(local).select("username", "track_id", "discovery_date"))
    first_artists = (first_tracks.join(track_artists, "track_id", "inner")
                     .groupBy("username", "artist_id")
                     .agg(F.min("discovery_date").alias("discovery_date")))

    def per_month(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("username", F.year("discovery_date").alias("stream_year"),
                           F.month("discovery_date").alias("stream_month"))
                .agg(F.count(F.lit(1)).alias(name)))

    keys = ["username", "stream_year", "stream_month"]
    return (per_month(first_tracks, "new_tracks")
            .join(per_month(first_artists, "new_artists"), keys, "full_outer")
            .select(*keys, F.coalesce("new_tracks", F.lit(0)).alias("new_tracks"),
                    F.coalesce("new_artists", F.lit(0)).alias("new_artists")))


def genre_discovery(local: DataFrame, track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """First date and time per (listener, genre); a play counts once per genre it reaches."""
    track_genres = track_artists.join(artist_genres, "artist_id").select("track_id", "genre").distinct()
    return (listener_track_rollup(local).join(track_genres, "track_id", "inner")
            .groupBy("username", "genre")
            .agg(F.min("discovery_date").alias("first_date"), F.sum("ms_played").alias("ms_played")))


def duplicate_plays_report(plays: DataFrame) -> DataFrame:
    """Per listener: rows, distinct play identities, repeats and the time the repeats add."""
    identity = ["username", "ts", "track_uri", "episode_uri", "ms_played"]
    ids = plays.groupBy(*identity).agg(F.count(F.lit(1)).alias("n"))
    per_user = ids.groupBy("username").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_plays"),
        F.sum((F.col("n") - 1) * F.col("ms_played")).alias("repeated_ms"))
    files = plays.groupBy("username").agg(F.countDistinct("source_file").alias("files"))
    return per_user.join(files, "username").select(
        "username", "rows", "distinct_plays",
        (F.col("rows") - F.col("distinct_plays")).alias("repeated_rows"),
        F.coalesce("repeated_ms", F.lit(0)).cast("bigint").alias("repeated_ms"), "files")


def platform_listening_share(local: DataFrame) -> DataFrame:
    g = (local.groupBy("stream_year", simplify_platform("platform").alias("platform"))
         .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays")))
    total = F.sum("ms_played").over(Window.partitionBy("stream_year"))
    return g.select("stream_year", "platform", "ms_played", "plays",
                    F.when(total != 0, F.col("ms_played") / total).alias("share"))


def platform_mapping_report(music: DataFrame) -> DataFrame:
    return (music.groupBy("platform")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("username").alias("listeners"))
            .select("platform", simplify_platform("platform").alias("simplified"), "plays",
                    "listeners"))


def skip_rate_by_track(music: DataFrame) -> DataFrame:
    g = music.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count("skipped").alias("known"),
        F.count(F.when(F.col("skipped"), F.lit(1))).alias("skips"))
    return g.withColumn("skip_rate", F.when(F.col("known") != 0, F.col("skips") / F.col("known")))


def listening_clock(local: DataFrame) -> DataFrame:
    weekday = ((F.dayofweek("datetime") + 5) % 7 + 1).alias("weekday")
    return (local.groupBy(weekday, F.hour("datetime").alias("hour"))
            .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("username").alias("listeners")))


def country_listening_time(local: DataFrame) -> DataFrame:
    return (local.groupBy("conn_country", "stream_year")
            .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("username").alias("listeners")))


def listener_cohort_retention(local: DataFrame) -> DataFrame:
    """Cohorts by first local month; active listeners at every later month offset.

    The grid of (cohort, offset) pairs is generated per cohort with
    ``sequence``, so months without any active listener still get a row.
    """
    months = materialize(local.select("username", F.trunc("stream_date", "month").alias("month")).distinct())
    cohort = months.groupBy("username").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohort, "username")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    # The last month holding any play is one aggregate value; it bounds every cohort's offsets.
    last_month = months.agg(F.max("month")).first()[0]
    if last_month is None:
        return active.select(F.col("cohort_month"), F.col("month_offset"),
                             F.lit(0).cast("bigint").alias("cohort_size"), F.col("active"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), "cohort_month").cast("int")))
        .alias("month_offset"))
    return (grid.join(active, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_size", F.coalesce("active", F.lit(0)).cast("bigint").alias("active")))
