"""Catalogue lookups: needed keys, request plans, resumption and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.entities import credits
from encore.operators.indexing import with_global_index
from encore.schemas import ENDPOINTS


def lookup_keys(music: DataFrame, played: DataFrame) -> DataFrame:
    """Distinct (endpoint, id) keys to look up.

    ``tracks``: track ids of music plays; ``audio-features``: tracks with a
    record; ``albums``: their non-null album ids; ``artists``: their credited
    artist ids.
    """
    def keys(endpoint: str, col: DataFrame) -> DataFrame:
        return col.where(F.col("id").isNotNull()).distinct().select(F.lit(endpoint).alias("endpoint"), "id")

    return (keys("tracks", music.select(F.col("track_id").alias("id")))
            .unionByName(keys("audio-features", played.select(F.col("track_id").alias("id"))))
            .unionByName(keys("albums", played.select(F.col("album_id").alias("id"))))
            .unionByName(keys("artists", credits(played).select(F.col("artist_id").alias("id")))))


def plan_batches(keys: DataFrame) -> DataFrame:
    """Split each endpoint's keys into requests of at most its limit.

    Keys get consecutive numbers per endpoint (a global index over keys sorted
    by endpoint, minus the endpoint's first index), so an endpoint with n keys
    and limit L gets exactly ceil(n / L) requests and only the last is short.
    Each request row holds at most L ids.
    """
    limits = F.create_map(*[x for ep, (_, _, n) in ENDPOINTS.items() for x in (F.lit(ep), F.lit(n))])
    idx = with_global_index(keys, "_i", "endpoint", "id")
    first = idx.groupBy("endpoint").agg(F.min("_i").alias("_first"))
    return (idx.join(first, "endpoint")
            .withColumn("batch_id", ((F.col("_i") - F.col("_first")) / limits[F.col("endpoint")])
                        .cast("long"))
            .groupBy("endpoint", "batch_id").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def done_keys(responses: DataFrame) -> DataFrame:
    """(endpoint, id) listed in some successful request, whatever came back."""
    return (responses.where(F.col("status") == 200)
            .select("endpoint", F.explode(F.split("requested_ids", ",")).alias("id"))
            .distinct())


def resume_keys(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Needed keys that no successful response has covered yet."""
    return keys.join(done_keys(responses), ["endpoint", "id"], "left_anti")


def involvement(music: DataFrame, played: DataFrame) -> DataFrame:
    """(kind, id, plays, ms_played) for every needed key, counted as plays involved.

    ``track``: a played id's own plays; ``features``: same for tracks with a
    record; ``album``: plays of its tracks; ``artist``: plays of tracks
    crediting it, once per credit row.
    """
    tracks = (music.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"),
                                            F.sum("ms_played").alias("ms_played"))
              .select(F.lit("track").alias("kind"), F.col("track_id").alias("id"), "plays", "ms_played"))
    feats = played.select(F.lit("features").alias("kind"), F.col("track_id").alias("id"), "plays",
                          "ms_played")
    albums = (played.where(F.col("album_id").isNotNull()).groupBy("album_id")
              .agg(F.sum("plays").alias("plays"), F.sum("ms_played").alias("ms_played"))
              .select(F.lit("album").alias("kind"), F.col("album_id").alias("id"), "plays", "ms_played"))
    artists = (credits(played, "plays", "ms_played").groupBy("artist_id")
               .agg(F.sum("plays").alias("plays"), F.sum("ms_played").alias("ms_played"))
               .select(F.lit("artist").alias("kind"), F.col("artist_id").alias("id"), "plays", "ms_played"))
    return tracks.unionByName(feats).unionByName(albums).unionByName(artists)


def with_resolution(needed: DataFrame, catalogs: dict[str, DataFrame]) -> DataFrame:
    """Flag each needed (kind, id) as resolved when its kind's catalogue has the id."""
    known = None
    for kind, cat in catalogs.items():
        k = cat.select(F.lit(kind).alias("kind"), "id").distinct()
        known = k if known is None else known.unionByName(k)
    return needed.join(known.withColumn("resolved", F.lit(True)), ["kind", "id"], "left").withColumn(
        "resolved", F.coalesce("resolved", F.lit(False)))


def unresolved_keys(resolved: DataFrame) -> DataFrame:
    return resolved.where(~F.col("resolved")).select("kind", "id", "plays", "ms_played")


COVERAGE_KINDS = ["track", "album", "artist", "features"]


def catalog_coverage(resolved: DataFrame) -> DataFrame:
    """Per kind: needed and unresolved keys and listening time, and the resolved share."""
    per = resolved.groupBy("kind").agg(
        F.count(F.lit(1)).alias("needed_keys"),
        F.count(F.when(~F.col("resolved"), F.lit(1))).alias("unresolved_keys"),
        F.sum("ms_played").alias("needed_ms"),
        F.sum(F.when(~F.col("resolved"), F.col("ms_played")).otherwise(F.lit(0))).alias("unresolved_ms"))
    kinds = resolved.sparkSession.createDataFrame([(k,) for k in COVERAGE_KINDS], "kind string")
    out = kinds.join(per, "kind", "left")
    need = F.coalesce("needed_ms", F.lit(0)).cast("bigint")
    unres = F.coalesce("unresolved_ms", F.lit(0)).cast("bigint")
    return out.select(
        "kind", F.coalesce("needed_keys", F.lit(0)).cast("bigint").alias("needed_keys"),
        F.coalesce("unresolved_keys", F.lit(0)).cast("bigint").alias("unresolved_keys"),
        need.alias("needed_ms"), unres.alias("unresolved_ms"),
        F.when(need != 0, 1 - unres / need).alias("resolved_share"))
