"""Recaps and charts: top-k per listener and period, yearly summaries, weekly charts.

Top-k selections use ``row_number() <= k`` over a window, which Spark plans
as a window group limit: each task keeps only the k best rows per group
before the shuffle, so a heavy listener never moves all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import nan_to_null
from encore.operators.listeners import listener_track_rollup
from encore.session import materialize

MONTH = ["stream_year", "stream_month"]


def top_k(df: DataFrame, keys: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``keys`` by ``order``; ties must be broken by ``order`` itself."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def monthly_top_tracks(local: DataFrame, k: int = 5) -> DataFrame:
    per = listener_track_rollup(local, *MONTH)
    ranked = top_k(per, ["username", *MONTH], [F.desc("ms_played"), F.asc("track_id")], k)
    return ranked.select("username", *MONTH, "rank", "track_id", "ms_played")


def monthly_top_albums(local: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most-listened albums per local month (albums of tracks with a record)."""
    albums = tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id")
    per = (listener_track_rollup(local, *MONTH).join(albums, "track_id", "inner")
           .groupBy("username", *MONTH, "album_id").agg(F.sum("ms_played").alias("ms_played")))
    ranked = top_k(per, ["username", *MONTH], [F.desc("ms_played"), F.asc("album_id")], k)
    return ranked.select("username", *MONTH, "rank", "album_id", "ms_played")


def _listener_artist_period(local: DataFrame, track_artists: DataFrame, *period: str) -> DataFrame:
    return (listener_track_rollup(local, *period).join(track_artists, "track_id", "inner")
            .groupBy("username", *period, "artist_id").agg(F.sum("ms_played").alias("ms_played")))


def monthly_top_artists(local: DataFrame, track_artists: DataFrame, k: int = 5) -> DataFrame:
    per = _listener_artist_period(local, track_artists, *MONTH)
    ranked = top_k(per, ["username", *MONTH], [F.desc("ms_played"), F.asc("artist_id")], k)
    return ranked.select("username", *MONTH, "rank", "artist_id", "ms_played")


def monthly_top_genres(local: DataFrame, track_artists: DataFrame, artist_genres: DataFrame,
                       k: int = 3) -> DataFrame:
    per = (_listener_artist_period(local, track_artists, *MONTH)
           .join(artist_genres, "artist_id", "inner")
           .groupBy("username", *MONTH, "genre").agg(F.sum("ms_played").alias("ms_played")))
    ranked = top_k(per, ["username", *MONTH], [F.desc("ms_played"), F.asc("genre")], k)
    return ranked.select("username", *MONTH, "rank", "genre", "ms_played")


def listener_genre_diversity(local: DataFrame, track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Per listener and local year: full-credit time over genres and its entropy (null without any time)."""
    keys = ["username", "stream_year"]
    total = F.sum("ms").over(Window.partitionBy(*keys))
    share = F.when(F.col("ms") > 0, F.col("ms") / F.col("total"))
    return (_listener_artist_period(local, track_artists, "stream_year").join(artist_genres, "artist_id")
            .groupBy(*keys, "genre").agg(F.sum("ms_played").alias("ms"))
            .withColumn("total", total).withColumn("share", share)
            .groupBy(*keys)
            .agg(F.sum("ms").alias("ms_played"), F.count("share").alias("genres"),
                 F.sum(F.col("share") * -F.ln("share")).alias("entropy")))


def _best(value: str, weight: str = "ms_played"):
    """Aggregate picking ``value`` with the largest ``weight``, ties to the smallest value."""
    return F.min(F.struct((-F.col(weight)).alias("w"), F.col(value).alias("v")))["v"]


def yearly_recap(local: DataFrame, track_artists: DataFrame) -> DataFrame:
    # The per-year rollup feeds three aggregations; compute it once.
    ut = materialize(listener_track_rollup(local, "stream_year"))
    base = ut.groupBy("username", "stream_year").agg(
        F.sum("ms_played").alias("ms_played"), F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("tracks"), _best("track_id").alias("top_track_id"))
    artists = (ut.join(track_artists, "track_id", "inner")
               .groupBy("username", "stream_year", "artist_id")
               .agg(F.sum("ms_played").alias("ms_played"))
               .groupBy("username", "stream_year")
               .agg(F.count(F.lit(1)).alias("artists"), _best("artist_id").alias("top_artist_id")))
    # A track's first date for the listener is the earliest of its per-year first dates.
    new = (ut.groupBy("username", "track_id").agg(F.min("discovery_date").alias("first"))
           .groupBy("username", F.year("first").alias("stream_year"))
           .agg(F.count(F.lit(1)).alias("new_tracks")))
    keys = ["username", "stream_year"]
    return (base.join(artists, keys, "left").join(new, keys, "left")
            .select(*keys, "ms_played", "plays", "tracks",
                    F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
                    F.coalesce("new_tracks", F.lit(0)).cast("bigint").alias("new_tracks"),
                    "top_track_id", "top_artist_id"))


def week_start(date_col) -> F.Column:
    """The Monday on or before a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def weekly_top_tracks(local: DataFrame, k: int = 50, min_ms: int = 30000) -> DataFrame:
    """Global weekly chart of counted streams (plays of at least ``min_ms``)."""
    per = (local.where(F.col("ms_played") >= min_ms)
           .groupBy(week_start("stream_date").alias("week_start"), "track_id")
           .agg(F.count(F.lit(1)).alias("streams"), F.countDistinct("username").alias("listeners")))
    ranked = top_k(per, ["week_start"], [F.desc("streams"), F.asc("track_id")], k)
    return ranked.select("week_start", "rank", "track_id", "streams", "listeners")


def genre_listening_time(artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    return (artist_genres.join(artists.select("artist_id", "ms_played"), "artist_id")
            .groupBy("genre").agg(F.sum("ms_played").alias("ms_played"),
                                  F.countDistinct("artist_id").alias("artists")))


def genre_audio_profile(track_artists: DataFrame, artist_genres: DataFrame,
                        audio_features: DataFrame) -> DataFrame:
    pairs = (track_artists.join(artist_genres, "artist_id").select("genre", "track_id").distinct()
             .join(audio_features, "track_id"))
    measures = ["energy", "valence", "danceability", "tempo"]
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("tracks"),
                                      *[F.avg(nan_to_null(m)).alias(m) for m in measures])


def release_decade_listening(played: DataFrame, albums: DataFrame) -> DataFrame:
    """Listening by release decade of the played tracks' albums (null when unknown).

    ``played`` holds one row per played track with a record, carrying its
    ms_played and play count, so the plays are already reduced per track.
    """
    year = F.col("release_year")
    decade = F.when(year.rlike("^[0-9]{4}$"), (year.cast("int") / 10).cast("int") * 10)
    rows = (played.select("track_id", "album_id", "ms_played", "plays")
            .join(albums.select("album_id", decade.alias("decade")), "album_id", "left"))
    return rows.groupBy("decade").agg(F.sum("ms_played").alias("ms_played"),
                                      F.sum("plays").alias("plays"),
                                      F.countDistinct("album_id").alias("albums"))


def album_completion(local: DataFrame, track_current: DataFrame, album_current: DataFrame,
                     share: float = 0.8) -> DataFrame:
    """Complete listens per (listener, album): how often every album track was played through."""
    rec = track_current.select(F.col("id").alias("track_id"), F.col("album.id").alias("album_id"),
                               "duration_ms").where(F.col("album_id").isNotNull())
    known = rec.groupBy("album_id").agg(F.count(F.lit(1)).alias("_known"))
    full = (local.select("username", "track_id", "ms_played").join(rec, "track_id")
            .where(F.col("ms_played") >= F.lit(share) * F.col("duration_ms"))
            .groupBy("username", "album_id", "track_id").agg(F.count(F.lit(1)).alias("n")))
    albums = album_current.select(F.col("id").alias("album_id"), F.col("total_tracks").alias("num_tracks"))
    per = (full.groupBy("username", "album_id")
           .agg(F.count(F.lit(1)).alias("full_tracks"), F.min("n").alias("_min"))
           .join(albums, "album_id").join(known, "album_id"))
    complete = F.when((F.col("full_tracks") == F.col("num_tracks"))
                      & (F.col("_known") == F.col("full_tracks")), F.col("_min")).otherwise(F.lit(0))
    return per.select("username", "album_id", "full_tracks", "num_tracks",
                      complete.cast("bigint").alias("complete_listens"))


# Target profile of the feature playlist: (feature, target value).
PLAYLIST_TARGET = [("danceability", 0.7), ("energy", 0.8), ("valence", 0.6), ("tempo", 125.0)]


def feature_playlist(audio_features: DataFrame, target=PLAYLIST_TARGET, k: int = 50) -> DataFrame:
    """The k played tracks nearest a target in standardised feature space.

    Means and population deviations are one global aggregate row; the k
    nearest are taken with a per-partition top-k before one small final sort.
    """
    names = [n for n, _ in target]
    cand = audio_features.select("track_id", *names)
    for n in names:
        cand = cand.where(F.col(n).isNotNull() & ~F.isnan(n))
    stats = cand.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                     *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    terms = []
    for n, t in target:
        mean, sd = stats[f"m_{n}"], stats[f"s_{n}"]
        if mean is None or sd is None or sd == 0:
            continue
        terms.append(F.pow((F.col(n) - F.lit(mean)) / F.lit(sd) - F.lit((t - mean) / sd), 2))
    dist = F.sqrt(sum(terms[1:], terms[0])) if terms else F.lit(0.0)
    best = cand.select("track_id", dist.alias("distance")).orderBy("distance", "track_id").limit(k)
    w = Window.orderBy("distance", "track_id")
    return best.select(F.row_number().over(w).alias("rank"), "track_id", "distance")
