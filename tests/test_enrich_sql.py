"""Batched enrichment with an in-process fake service; SQL over the written model."""

import json
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import lookups
from encore.plans import sql as sqljobs
from encore.plans.tables import refresh_tables
from encore.sources.enrich import fetch_responses, response_table
from encore.sources.responses import decode_catalog_responses


def _plan(spark, n_keys, endpoint="tracks"):
    keys = spark.createDataFrame([(endpoint, f"id{i:04d}") for i in range(n_keys)], "endpoint string, id string")
    return lookups.plan_batches(keys)


def make_fake_fetch(marker):
    """Made-up service: the first call for a request holding id0003 fails, later calls answer.

    The "already failed" flag is a file, which every local worker process sees.
    """
    def fetch(endpoint, ids):
        if "id0003" in ids and not os.path.exists(marker):
            open(marker, "w").close()
            return 503, json.dumps({"error": {"status": 503, "message": "busy"}})
        return 200, json.dumps({"tracks": [{"id": i, "name": i.upper()} for i in ids]})
    return fetch


def test_fetch_covers_every_key_once_with_retries(spark, tmp_path):
    for n in (0, 1, 50, 51):
        plan = _plan(spark, n)
        got = fetch_responses(plan, make_fake_fetch(str(tmp_path / f"failed{n}")), str(tmp_path / f"r{n}"), f"run{n}", parallelism=3,
                              backoff=0.0)
        ok = got.where(F.col("status") == 200)
        assert ok.count() == (0 if n == 0 else -(-n // 50))
        ids = [i for r in ok.collect() for i in r.requested_ids.split(",")]
        assert sorted(ids) == [f"id{i:04d}" for i in range(n)]
        if n >= 4:
            assert got.where(F.col("status") == 503).count() == 1
        decoded = decode_catalog_responses(got)
        assert decoded.count() == n
        keys = spark.createDataFrame([("tracks", f"id{i:04d}") for i in range(n)], "endpoint string, id string")
        assert lookups.resume_keys(keys, got).count() == 0


def test_refused_requests_do_not_hold_up_the_others(spark, tmp_path):
    """The made-up service refuses every fifth request once; a long plan is sent in few jobs."""
    marks = str(tmp_path)

    def fetch(endpoint, ids):
        mark = f"{marks}/{ids[0]}"
        if int(ids[0][2:]) % 250 == 0 and not os.path.exists(mark):
            open(mark, "w").close()
            return 429, "{}"
        return 200, json.dumps({"tracks": [{"id": i} for i in ids]})

    got = fetch_responses(_plan(spark, 6000), fetch, str(tmp_path / "responses"), "run", parallelism=1, backoff=0.5, wave_requests=1)
    rows = got.select("requested_ids", "status", "fetched_at").collect()
    assert len({r.requested_ids for r in rows if r.status == 200}) == 120 and sum(r.status == 429 for r in rows) == 24
    assert len([f for f in os.listdir(tmp_path / "responses") if f.startswith("part-")]) <= 51

    plan = _plan(spark, 2000).withColumn("ids", F.transform("ids", lambda i: F.concat(F.lit("i"), F.lit("d1"), F.substring(i, 3, 4))))
    times = sorted(r.fetched_at for r in fetch_responses(plan, fetch, str(tmp_path / "more"), "more", parallelism=1, backoff=0.5).collect())
    assert (times[-1] - times[0]).total_seconds() < 2.5


class Stopped(BaseException):
    """Ends a task as a stopped run would; the fetcher does not catch it."""


def test_stopped_fetch_resumes_with_remaining_keys(spark, tmp_path):
    """The made-up service notes each request as a file and stops the first run at its third wave."""
    keys = spark.createDataFrame([("tracks", f"id{i:04d}") for i in range(200)], "endpoint string, id string")
    path = str(tmp_path / "responses")

    def fetch_run(name, stop_at):
        asked = tmp_path / name
        asked.mkdir()
        noted = str(asked)

        def fetch(endpoint, ids):
            if stop_at in ids:
                raise Stopped
            open(f"{noted}/{ids[0]}", "w").close()
            return 200, json.dumps({"tracks": [{"id": i} for i in ids]})

        plan = lookups.plan_batches(lookups.resume_keys(keys, response_table(spark, path)))
        try:
            fetch_responses(plan, fetch, path, name, wave_requests=1)
        finally:
            fetch_run.asked = sorted(os.listdir(noted))

    with pytest.raises(Exception):
        fetch_run("first", "id0100")
    assert fetch_run.asked == ["id0000", "id0050"]
    fetch_run("second", None)
    assert fetch_run.asked == ["id0100", "id0150"]
    assert lookups.resume_keys(keys, response_table(spark, path)).count() == 0


def test_sql_over_written_model(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    out = str(tmp_path / "model")
    refresh_tables(spark, source, out)
    res = sqljobs.run_sql(spark, "SELECT count(*) AS n, sum(ms_played) AS ms FROM tracks", out).first()
    tracks = spark.read.parquet(f"{out}/tracks")
    assert res.n == tracks.count()
    assert res.ms == tracks.agg(F.sum("ms_played")).first()[0]
    joined = sqljobs.run_sql(spark, sqljobs.ARTIST_GENRE_TIME_SQL, out)
    assert joined.count() == spark.read.parquet(f"{out}/artists").count()
