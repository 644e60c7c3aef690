"""Export-folder reading and the table sink's write modes."""

import json

import pytest
from encore.plans.ingest import append_exports_to_history
from encore.schemas import PLAYS
from encore.sources.sinks import write_table


def _write(path, records, pretty=False):
    with open(path, "w") as f:
        json.dump(records, f, indent=2 if pretty else None)


def test_merge_without_username_is_repeatable(spark, tmp_path):
    # A made-up record whose sender is unknown.
    history = str(tmp_path / "history")
    spark.createDataFrame([], PLAYS).write.parquet(history)
    body = '[{"ts": "2023-01-01T00:00:00Z", "track_uri": "svc:track:a", "ms_played": 1}]'
    files = spark.createDataFrame([(1, "u", "f", body)], "file_id long, username string, file_name string, body string")
    assert [append_exports_to_history(spark, history, files) for _ in range(3)] == [1, 0, 0]


def test_sink_modes(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_table(df, path, "fail")
    with pytest.raises(Exception):
        write_table(df, path, "fail")
    write_table(df, path, "append")
    assert spark.read.parquet(path).count() == 2
    write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(ValueError):
        write_table(df, path, "upsert")
