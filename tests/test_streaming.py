"""Streaming jobs equal their batch counterparts, across batch boundaries, late files and restarts."""

import os
import random
import tempfile

import pytest

from encore.plans import ingest, listening, tables
from encore.streaming import jobs
from encore.streaming.jobs import merge_sessions
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def split_source(spark, data_dir):
    """sf0.01 plays stored as a folder of four part files; the last part is held back."""
    src = tempfile.mkdtemp(prefix="encore-stream-src-")
    plays = spark.read.parquet(f"{data_dir}/sf0.01/plays.parquet")
    parts = plays.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:3]):
        part.write.mode("append").parquet(f"{src}/plays.parquet")
    return src, parts[3]


def _same(a, b):
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


STREAM_VS_BATCH = [
    (jobs.streaming_clean_history, tables.build_clean_history),
    (jobs.streaming_track_totals, listening.track_listening_stats),
    (jobs.streaming_listener_daily, listening.daily_listening),
    (jobs.streaming_sessions, listening.listening_sessions),
]


def test_streams_survive_late_files_and_restarts(spark, split_source):
    src, held_back = split_source
    for stream_job, _ in STREAM_VS_BATCH:
        stream_job(spark, src, max_files=1)
    # The fourth part arrives after a stop; its rows interleave in time with the rest.
    held_back.write.mode("append").parquet(f"{src}/plays.parquet")
    for stream_job, batch_job in STREAM_VS_BATCH:
        got = stream_job(spark, src, max_files=1)
        _same(got, batch_job(spark, src))
        # A restart with nothing new changes nothing.
        _same(stream_job(spark, src, max_files=1), got)


def test_streaming_export_ingest_matches_batch(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    _same(jobs.streaming_export_ingest(spark, src), ingest.ingest_export_files(spark, src))
    _same(jobs.streaming_export_quarantine(spark, src), ingest.export_quarantine(spark, src))


def _sessions_brute(points, gap=1800):
    points = sorted(points)
    out = []
    for t, ms, tr in points:
        if out and t - out[-1][1] <= gap:
            s = out[-1]
            out[-1] = (s[0], t, s[2] + 1, s[3] + ms, s[4] | {tr})
        else:
            out.append((t, t, 1, ms, {tr}))
    return out


@pytest.mark.parametrize("seed", range(5))
def test_merge_sessions_is_order_free(seed):
    rnd = random.Random(seed)
    points = [(rnd.randrange(0, 40000), rnd.randrange(0, 1000), rnd.choice("abc")) for _ in range(60)]
    points += points[:5]
    want = _sessions_brute(points)
    for chunk in (1, 7, 60):
        order = points[:]
        rnd.shuffle(order)
        state = []
        for i in range(0, len(order), chunk):
            state = merge_sessions(state + [(t, t, 1, ms, {tr}) for t, ms, tr in order[i:i + chunk]])
        assert state == want


def test_export_ingest_stream_lands_each_file_once_across_restarts(spark, data_dir, tmp_path):
    src = str(tmp_path / "src")
    files = spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet")
    first, second = files.randomSplit([1.0, 1.0], seed=5)
    first.write.parquet(f"{src}/export_files.parquet")
    jobs.streaming_export_ingest(spark, src)
    second.write.mode("append").parquet(f"{src}/export_files.parquet")
    got = jobs.streaming_export_ingest(spark, src)
    _same(got, ingest.ingest_export_files(spark, src))
    _same(jobs.streaming_export_quarantine(spark, src), ingest.export_quarantine(spark, src))
    keys = [(r.file_id, r.record_index) for r in got.select("file_id", "record_index").collect()]
    assert len(keys) == len(set(keys))


def test_small_export_files_are_ingested_together(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet")
    files.repartition(4).write.parquet(f"{tmp_path}/export_files.parquet")
    jobs.streaming_export_ingest(spark, str(tmp_path))
    landed = spark.read.parquet(f"{jobs.stream_home(spark, 'export_ingest', str(tmp_path))}/landing")
    assert landed.select("_batch").distinct().count() == 1
