"""Ingestion, lookup and upsert jobs against DuckDB JSON SQL."""

import math

import pytest
from pyspark.sql import functions as F

from encore.plans import ingest as jobs
from encore.plans import ingest_sql as sql
from encore.schemas import ENDPOINTS
from tests.oracle import assert_same, duck

NAMES = [
    "ingest_export_files", "export_quarantine", "export_ingest_audit", "append_new_exports",
    "decode_catalog_responses", "upsert_track_catalog", "upsert_artist_catalog",
    "upsert_album_catalog", "upsert_feature_catalog", "resume_lookup_keys", "unresolved_keys",
    "catalog_coverage",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_ingest_matches_sql(spark, data_dir, scale, name):
    source = f"{data_dir}/{scale}"
    query = getattr(sql, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, source), duck(source), query)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_batches_cover_keys_once(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    plan = jobs.lookup_batches(spark, source).collect()
    con = duck(source)
    from encore.plans.tables_sql import MODEL_CTES
    needed = con.execute(MODEL_CTES.rstrip() + sql.KEYS_CTE + " SELECT endpoint, id FROM needed").fetchall()
    by_ep = {}
    for ep, i in needed:
        by_ep.setdefault(ep, set()).add(i)
    for ep, (_, _, limit) in ENDPOINTS.items():
        reqs = [r for r in plan if r.endpoint == ep]
        ids = [i for r in reqs for i in r.ids]
        assert len(ids) == len(set(ids))
        assert set(ids) == by_ep.get(ep, set())
        assert all(0 < len(r.ids) <= limit for r in reqs)
        assert len(reqs) == math.ceil(len(ids) / limit)
        assert sorted(r.batch_id for r in reqs) == list(range(len(reqs)))


def test_chronological_history_numbers_in_ts_order(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = jobs.chronological_history(spark, source).orderBy("seq").collect()
    con = duck(source)
    n, = con.execute("SELECT count(*) FROM plays WHERE track_uri IS NOT NULL").fetchone()
    assert [r.seq for r in rows] == list(range(1, n + 1))
    assert all(a.ts <= b.ts for a, b in zip(rows, rows[1:]))
    want = sorted(con.execute(
        "SELECT ts, username, string_split(track_uri, ':')[3], ms_played FROM plays "
        "WHERE track_uri IS NOT NULL").fetchall(), key=str)
    assert sorted([(r.ts, r.username, r.track_id, r.ms_played) for r in rows], key=str) == want


def test_decode_fails_on_malformed_success(spark):
    # A made-up successful response whose body is not the endpoint's envelope.
    bad = spark.createDataFrame(
        [(1, "tracks", "x", None, 200, '{"error": "oops"}')],
        "response_id bigint, endpoint string, requested_ids string, fetched_at timestamp, "
        "status int, body string")
    from encore.sources.responses import decode_catalog_responses
    with pytest.raises(Exception):
        decode_catalog_responses(bad).collect()
    assert decode_catalog_responses(bad.withColumn("status", F.lit(429))).count() == 0


def test_history_upsert_is_idempotent(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    history = str(tmp_path / "history")
    spark.read.parquet(f"{source}/plays.parquet").write.parquet(history)
    before = spark.read.parquet(history).count()
    files = spark.read.parquet(f"{source}/export_files.parquet")
    added = jobs.append_exports_to_history(spark, history, files)
    merged = jobs.append_new_exports(spark, source)
    assert added == merged.count() - before
    assert spark.read.parquet(history).count() == merged.count()
    assert jobs.append_exports_to_history(spark, history, files) == 0
    assert spark.read.parquet(history).count() == merged.count()
