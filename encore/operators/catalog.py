"""Catalogue records: one current record per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_records(catalog: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """Keep, per ``key``, the row with the latest ``order`` value.

    Rows tied on (key, fetched_at) are copies, so any of them may win. This is
    one hash aggregation with a map-side partial step, so a key fetched many
    times never lands whole in one task before being reduced.
    """
    rest = [c for c in catalog.columns if c != key]
    return (catalog.groupBy(key)
            .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def slim_track_records(catalog: DataFrame) -> DataFrame:
    """Track lookups with only the fields the model reads, nested names kept.

    Reducing to current records sorts whole records, so trimming nested
    structs first (album name and type, artist names) keeps that sort small.
    """
    return catalog.select(
        "id", "fetched_at", "name", F.struct(F.col("album.id").alias("id")).alias("album"),
        F.transform("artists", lambda a: F.struct(a["id"].alias("id"))).alias("artists"),
        "popularity", "disc_number", "track_number", "explicit", "duration_ms",
        F.struct(F.col("external_urls.web").alias("web")).alias("external_urls"))


def slim_album_records(catalog: DataFrame) -> DataFrame:
    """Album lookups with only the fields the model reads (image urls, artist ids)."""
    return catalog.select(
        "id", "fetched_at", "name", "album_type", "total_tracks", "popularity",
        F.transform("images", lambda i: F.struct(i["url"].alias("url"))).alias("images"),
        "release_date", "release_date_precision",
        F.transform("artists", lambda a: F.struct(a["id"].alias("id"))).alias("artists"),
        F.struct(F.col("external_urls.web").alias("web")).alias("external_urls"))
