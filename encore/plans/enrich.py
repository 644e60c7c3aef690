"""Catalogue enrichment job: plan, fetch and store lookup responses."""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import lookups
from encore.operators.history import music_plays
from encore.plans.model import ListeningModel
from encore.plans.tables import table_location
from encore.schemas import ENDPOINTS
from encore.session import materialize, model_dir
from encore.sources.enrich import Fetch, Send, fetch_responses, response_table, send_in_waves
from encore.sources.responses import decoded_records
from encore.sources.tables import Sources


def responses_location(spark: SparkSession, source_dir: str) -> str:
    """The response table that all fetch runs over one source folder share."""
    return table_location(spark, "fetched_responses", model_dir(spark, source_dir))


def remaining_keys(spark: SparkSession, source_dir: str, responses_path: str | None = None) -> DataFrame:
    """Needed lookup keys without a successful response, received with the source tables or fetched since."""
    m = ListeningModel(spark, source_dir)
    columns = ["endpoint", "requested_ids", "status"]
    fetched = response_table(spark, responses_path or responses_location(spark, source_dir))
    return lookups.resume_keys(lookups.lookup_keys(music_plays(m.plays), m.played),
                               m.src.catalog_responses.select(*columns).unionByName(fetched.select(*columns)))


def batched_enrichment(spark: SparkSession, source_dir: str, fetch: Fetch, parallelism: int = 8,
                       responses_path: str | None = None) -> DataFrame:
    """Fetch catalogue records for every key that still lacks a response; return the response table.

    A stopped run picks up where it left off, and a repeated one asks for
    nothing that has been answered.
    """
    plan = lookups.plan_batches(remaining_keys(spark, source_dir, responses_path))
    return fetch_responses(plan, fetch, responses_path or responses_location(spark, source_dir),
                           uuid.uuid4().hex, parallelism)


def complete_catalog(spark: SparkSession, source_dir: str, send: Send, responses_path: str | None = None,
                     wave_requests: int = 200) -> DataFrame:
    """Fetch the records of all played tracks, then of the albums, artists and features that those lead to.

    The keys of the second stage come from the answered tracks themselves, so a
    newly fetched track brings its album and artists along in the same run. All
    responses, received with the source tables or appended by any run, count as
    answers. Returns a row for each endpoint: needed keys, those answered before
    this run, those requested, successful requests, and keys with a record at the end.
    """
    path = responses_path or responses_location(spark, source_dir)
    received = Sources(spark, source_dir).catalog_responses

    def responses() -> DataFrame:
        return received.unionByName(response_table(spark, path).select(received.columns))

    def distinct_keys(endpoint: str, ids: DataFrame) -> DataFrame:
        return ids.toDF("id").where("id is not null").distinct().select(F.lit(endpoint).alias("endpoint"), "id")

    def successes(table: DataFrame) -> DataFrame:
        return table.where("status = 200").groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))

    def fetch_stage(needed: DataFrame) -> DataFrame:
        """Request the unanswered keys; return all of them with a mark on those answered before."""
        done = lookups.done_keys(responses()).withColumn("answered", F.lit(True))
        keys = materialize(needed.join(done, ["endpoint", "id"], "left").fillna(False, ["answered"]))
        plan = lookups.plan_batches(keys.where(~F.col("answered")).select("endpoint", "id"))
        send_in_waves(plan, send, path, uuid.uuid4().hex, wave_requests)
        return keys

    before = materialize(successes(response_table(spark, path)))
    tracks = fetch_stage(distinct_keys("tracks", music_plays(Sources(spark, source_dir).plays).select("track_id")))
    records = materialize(decoded_records(responses(), "tracks").join(tracks.select("id"), "id", "left_semi")
                          .select("id", F.col("album.id").alias("album"), F.col("artists.id").alias("artists")))
    others = fetch_stage(distinct_keys("albums", records.select("album"))
                         .unionByName(distinct_keys("artists", records.select(F.explode("artists"))))
                         .unionByName(distinct_keys("audio-features", records.select("id"))))

    resolved = reduce(DataFrame.unionByName, [distinct_keys(e, decoded_records(responses(), e).select("id")) for e in ENDPOINTS])
    keys = (tracks.unionByName(others).join(resolved.withColumn("resolved", F.lit(1)), ["endpoint", "id"], "left")
            .groupBy("endpoint").agg(F.count(F.lit(1)).alias("needed"), F.count_if("answered").alias("answered_before"),
                                     F.count("resolved").alias("resolved")))
    made = successes(response_table(spark, path)).join(before.withColumnRenamed("n", "earlier"), "endpoint", "left").select(
        "endpoint", (F.col("n") - F.coalesce("earlier", F.lit(0))).alias("requests"))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("needed", "answered_before", "requests", "resolved")}
    return (spark.createDataFrame([(e,) for e in ENDPOINTS], "endpoint string")
            .join(keys, "endpoint", "left").join(made, "endpoint", "left")
            .select("endpoint", count["needed"], count["answered_before"],
                    F.coalesce(F.col("needed") - F.col("answered_before"), F.lit(0)).alias("requested"),
                    count["requests"], count["resolved"]))
