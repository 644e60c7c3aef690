"""Distributed catalogue lookups: fetch planned requests in bounded parallel batches.

The caller supplies ``fetch(endpoint, ids) -> (status, body)``, the only code
that talks to the external catalogue service. Requests are dealt to a fixed
number of partitions, which bounds how many run at once; each task sends its
requests one after another, retrying throttled (429) and server (5xx) answers
after the others, with backoff and a bounded number of times. Every attempt is stored, failed ones
included, so an error body is never mistaken for "no records". All runs share
one response table and append to it wave by wave, so a stopped run keeps what it
has fetched and the next one asks only for keys without a successful response.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.sinks import write_table

# The task function runs in Python workers, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = ("response_id long, endpoint string, requested_ids string, "
                   "fetched_at timestamp, status int, body string")

Fetch = Callable[[str, list], tuple]

#: Turns requests (endpoint, batch_id, ids) into responses (``RESPONSE_SCHEMA``).
Send = Callable[[DataFrame], DataFrame]

#: Jobs that send one plan, so a stopped run of a long plan loses a fiftieth of it at most.
MOST_WAVES = 50


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_partition(fetch: Fetch, run_id: str, attempts: int, backoff: float):
    """The per-partition body: send each planned request, retrying within bounds.

    A refused request is sent again after the others, so they need not wait for it. Only
    when refusals follow each other is the service taken to be busy, and every request waits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        in_a_row = 0
        for pdf in batches:
            waiting = [(endpoint, batch_id, list(ids)) for endpoint, batch_id, ids in zip(pdf["endpoint"], pdf["batch_id"], pdf["ids"])]
            for attempt in range(attempts):
                refused = []
                for endpoint, batch_id, ids in waiting:
                    try:
                        status, body = fetch(endpoint, ids)
                    except Exception as err:
                        status, body = 599, f'{{"error": {{"status": 599, "message": "{type(err).__name__}"}}}}'
                    rid = xxhash.xxh64_intdigest(f"{run_id}|{endpoint}|{batch_id}|{attempt}") >> 1
                    yield pd.DataFrame({"response_id": [rid], "endpoint": [endpoint], "requested_ids": [",".join(ids)],
                                        "fetched_at": [datetime.now(timezone.utc)], "status": [int(status)],
                                        "body": [body]})
                    if not _retryable(int(status)):
                        in_a_row = 0
                        continue
                    refused.append((endpoint, batch_id, ids))
                    in_a_row += 1
                    if in_a_row > 2:
                        time.sleep(backoff * 2 ** min(in_a_row - 3, attempts))
                if not refused:
                    break
                time.sleep(backoff * (2 ** attempt))
                waiting = refused

    return run


def response_table(spark: SparkSession, path: str) -> DataFrame:
    """All stored responses at ``path``; the table is created empty when it does not exist."""
    spark.createDataFrame([], RESPONSE_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def fetch_responses(plan: DataFrame, fetch: Fetch, responses_path: str, run_id: str, parallelism: int = 8,
                    attempts: int = 4, backoff: float = 0.5, wave_requests: int | None = None) -> DataFrame:
    """Fetch every request of ``plan`` (endpoint, batch_id, ids) in stored waves; return the whole response table.

    At most ``parallelism`` requests are in flight at once. A wave has 25 for each of them, unless told otherwise.
    """
    def send(requests: DataFrame) -> DataFrame:
        return requests.repartition(parallelism).mapInPandas(fetch_partition(fetch, run_id, attempts, backoff), RESPONSE_SCHEMA)

    return send_in_waves(plan, send, responses_path, run_id, wave_requests or 25 * parallelism)


def send_in_waves(plan: DataFrame, send: Send, responses_path: str, run_id: str, wave_requests: int) -> DataFrame:
    """Send the requests of ``plan`` and append the responses to one table, which is returned.

    The plan is first stored beside the response table, in waves of
    ``wave_requests`` requests of each endpoint. Each wave is read from there,
    sent and stored before the next one starts, so a stopped run loses one wave at most.
    Of more than ``MOST_WAVES``, several are sent together, as each costs a job of its own.
    """
    spark, stored = plan.sparkSession, f"{responses_path.rstrip('/')}_plans/run={run_id}"
    waves = plan.withColumn("wave", F.floor(F.col("batch_id") / wave_requests)).repartition("wave")
    write_table(waves, stored, "fail", ["wave"])
    waves = spark.read.schema("endpoint string, batch_id long, ids array<string>, wave long").parquet(stored)
    last = waves.agg(F.max("wave")).first()[0]
    count = 0 if last is None else last + 1
    together = -(-count // MOST_WAVES) or 1
    for wave in range(0, count, together):
        write_table(send(waves.where(F.col("wave").between(wave, wave + together - 1)).drop("wave")), responses_path, "append")
    return response_table(spark, responses_path)
