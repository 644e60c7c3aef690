"""Plays without a catalogue record, matched to catalogue tracks by the names that they print."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import track_id_from_uri
from encore.operators.catalog import current_records


def name_key(name: Column | str) -> Column:
    """A name lower-cased, trimmed and with single spaces; null when nothing is left."""
    key = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(key != "", key)


def recover_unresolved_plays(music: DataFrame, track_catalog: DataFrame) -> DataFrame:
    """Per distinct URI and names of unresolved plays: their plays, time and the matching track.

    A match has the play's track name and credits an artist of its artist name.
    Tracks of the play's album come first, then the most popular, then the
    smallest id. The catalogue is reduced to one best track for each pair of
    names, with and without the album, so a common title never multiplies rows.
    """
    names = ["track_uri", "track_name", "artist_name", "album_name"]
    unresolved = (music.groupBy(*names)
                  .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms_played"))
                  .withColumn("id", track_id_from_uri("track_uri"))
                  .join(track_catalog.select("id"), "id", "left_anti").drop("id")
                  .withColumns({"track_key": name_key("track_name"), "artist_key": name_key("artist_name"),
                                "album_key": name_key("album_name")}))

    current = current_records(track_catalog.select(
        "id", "fetched_at", "popularity", F.col("name").alias("track"), F.col("album.name").alias("album"),
        F.col("artists.name").alias("artists")))
    known = current.select("id", "popularity", name_key("track").alias("track_key"),
                           name_key("album").alias("album_key"), F.explode("artists").alias("artist"))
    known = known.withColumn("artist_key", name_key("artist"))
    best = F.min(F.struct(-F.col("popularity"), "id"))["id"]
    pair = ["track_key", "artist_key"]
    on_album = known.groupBy(*pair, "album_key").agg(best.alias("album_match"))
    anywhere = known.groupBy(*pair).agg(best.alias("any_match"))
    return (unresolved.join(on_album, [*pair, "album_key"], "left").join(anywhere, pair, "left")
            .select(*names, F.coalesce("album_match", "any_match").alias("match_id"), "plays", "ms_played"))
