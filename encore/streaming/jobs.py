"""Streaming versions of the clean history, running totals, sessions and export ingest.

Each job reads its source table as a stream, processes everything available
(``availableNow``), and can be stopped and restarted at any point: progress
and operator state live in a checkpoint in the shared folder, and each
micro-batch is written idempotently, so rows are neither lost nor repeated.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from encore.operators.history import clean_history, local_plays, music_plays
from encore.operators.sessions import play_epoch
from encore.sources import exports
from encore.streaming.common import (
    latest_versions,
    read_table_stream,
    run_available,
    stream_home,
    write_batch,
)

# The state functions below run in Python workers, which may not have this
# package installed; ship them (and the helpers they call) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def streaming_clean_history(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean arriving plays into an append-only Parquet table (exactly-once file sink)."""
    home = stream_home(spark, "clean_history", source_dir)
    cleaned = clean_history(read_table_stream(spark, source_dir, "plays", max_files))
    run_available(cleaned.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{home}/checkpoint")
                  .option("path", f"{home}/table"))
    return spark.read.parquet(f"{home}/table")


TRACK_TOTAL_COLUMNS = ["track_id", "ms_played", "plays", "discovery_date"]


def streaming_track_totals(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running per-track totals and first dates; each batch's updated rows land in a change table."""
    home = stream_home(spark, "track_totals", source_dir)
    totals = (local_plays(read_table_stream(spark, source_dir, "plays", max_files))
              .groupBy("track_id")
              .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays"),
                   F.min("stream_date").alias("discovery_date")))
    run_available(totals.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{home}/checkpoint")
                  .foreachBatch(lambda df, i: write_batch(df, f"{home}/changes", i)))
    return latest_versions(spark, f"{home}/changes", ["track_id"], TRACK_TOTAL_COLUMNS,
                           "track_id string, ms_played long, plays long, discovery_date date")


DAILY_COLUMNS = ["username", "stream_date", "ms_played", "plays", "tracks"]
DAILY_OUT = "username string, stream_date date, ms_played long, plays long, tracks long"


def streaming_listener_daily(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-listener daily totals kept in aggregation state; late plays update their own day.

    The distinct tracks of a day are held as a set in the state store (a day
    holds few tracks), so the whole job stays in the JVM; there is no
    watermark, because plays that arrive days late must still count.
    """
    home = stream_home(spark, "listener_daily", source_dir)
    days = (local_plays(read_table_stream(spark, source_dir, "plays", max_files))
            .groupBy("username", "stream_date")
            .agg(F.sum("ms_played").alias("ms_played"), F.count(F.lit(1)).alias("plays"),
                 F.collect_set("track_id").alias("_tracks"))
            .select("username", "stream_date", "ms_played", "plays",
                    F.size("_tracks").cast("long").alias("tracks")))
    run_available(days.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{home}/checkpoint")
                  .foreachBatch(lambda df, i: write_batch(df, f"{home}/changes", i)))
    return latest_versions(spark, f"{home}/changes", ["username", "stream_date"], DAILY_COLUMNS,
                           DAILY_OUT)


SESSION_GAP = 1800
SESSION_STATE = ("starts array<long>, ends array<long>, plays array<long>, ms array<long>, "
                 "tracks array<array<string>>")
SESSION_OUT = ("username string, session_start long, session_end long, plays long, "
               "ms_played long, tracks long, live boolean")


def merge_sessions(sessions: list[tuple], gap: int = SESSION_GAP) -> list[tuple]:
    """Merge (start, end, plays, ms, track set) intervals whose gap is at most ``gap``."""
    out: list[list] = []
    for s, e, n, ms, tr in sorted(sessions, key=lambda x: (x[0], x[1])):
        if out and s - out[-1][1] <= gap:
            cur = out[-1]
            cur[1] = max(cur[1], e)
            cur[2] += n
            cur[3] += ms
            cur[4] = cur[4] | tr
        else:
            out.append([s, e, n, ms, set(tr)])
    return [tuple(x) for x in out]


def _update_sessions(key, batches, state):
    old = []
    if state.exists:
        starts, ends, plays, ms, tracks = state.get
        old = [(s, e, n, m, set(t)) for s, e, n, m, t in zip(starts, ends, plays, ms, tracks)]
    new = list(old)
    for pdf in batches:
        for t, ms_played, track in zip(pdf["epoch"], pdf["ms_played"], pdf["track_id"]):
            new.append((int(t), int(t), 1, int(ms_played), {track}))
    merged = merge_sessions(new)
    state.update(([s[0] for s in merged], [s[1] for s in merged], [s[2] for s in merged],
                  [s[3] for s in merged], [sorted(s[4]) for s in merged]))
    before = {s[0]: s for s in old}
    after = {s[0] for s in merged}
    rows = [(key[0], s, s_[1], s_[2], s_[3], len(s_[4]), False)
            for s, s_ in before.items() if s not in after]
    rows += [(key[0], s[0], s[1], s[2], s[3], len(s[4]), True) for s in merged
             if before.get(s[0]) is None or before[s[0]][:4] != s[:4] or before[s[0]][4] != s[4]]
    yield pd.DataFrame(rows, columns=["username", "session_start", "session_end", "plays",
                                      "ms_played", "tracks", "live"])


SESSION_COLUMNS = ["username", "session_start", "session_end", "plays", "ms_played", "tracks"]


def streaming_sessions(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Listener sessions kept in state; late plays extend or merge them, superseded ones are retracted."""
    home = stream_home(spark, "sessions", source_dir)
    plays = music_plays(read_table_stream(spark, source_dir, "plays", max_files)).select(
        "username", "track_id", "ms_played", play_epoch("ts").alias("epoch"))
    changes = plays.groupBy("username").applyInPandasWithState(
        _update_sessions, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(changes.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{home}/checkpoint")
                  .foreachBatch(lambda df, i: write_batch(df, f"{home}/changes", i)))
    cur = latest_versions(spark, f"{home}/changes", ["username", "session_start"],
                          SESSION_COLUMNS, SESSION_OUT, live="live")
    return cur.select("username", F.timestamp_seconds("session_start").alias("session_start"),
                      F.timestamp_seconds("session_end").alias("session_end"), "plays",
                      "ms_played", "tracks")


def _ingest_batch(home: str):
    def run(df: DataFrame, batch_id: int) -> None:
        files, records = exports.parse_export_files(df)
        write_batch(exports.landing(records), f"{home}/landing", batch_id)
        write_batch(exports.quarantine(files, records), f"{home}/quarantine", batch_id)
    return run


def _ingest(spark: SparkSession, source_dir: str) -> str:
    home = stream_home(spark, "export_ingest", source_dir)
    files = read_table_stream(spark, source_dir, "export_files", max_bytes=256 << 20)
    run_available(files.writeStream.option("checkpointLocation", f"{home}/checkpoint")
                  .foreachBatch(_ingest_batch(home)))
    return home


def streaming_export_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate export files as they arrive; landing and quarantine written once per batch."""
    home = _ingest(spark, source_dir)
    return spark.read.parquet(f"{home}/landing").drop("_batch").select(*exports.LANDING_COLUMNS)


def streaming_export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine output of :func:`streaming_export_ingest`."""
    home = _ingest(spark, source_dir)
    return spark.read.parquet(f"{home}/quarantine").drop("_batch")
