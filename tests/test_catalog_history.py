"""Popularity when heard: results by hand, and tasks that follow the number of plays."""

import datetime as dt

from encore.operators import catalog_history


def test_more_plays_are_grouped_in_more_tasks(spark, monkeypatch):
    # Made-up plays of one track that was looked up twice.
    monkeypatch.setattr(catalog_history, "TASK_PLAYS", 10)
    plays = [(f"u{i % 200}", "a", f"202{i // 200}-06-01T00:00:00Z") for i in range(400)]
    music = spark.createDataFrame(plays, "username string, track_id string, ts string")
    lookups = spark.createDataFrame([("a", dt.datetime(2020, 1, 1), 10), ("a", dt.datetime(2021, 1, 1), 30)],
                                    "id string, fetched_at timestamp, popularity long")
    got = catalog_history.popularity_when_heard(music, lookups)
    assert got.rdd.getNumPartitions() >= 40
    assert {tuple(r)[1:] for r in got.collect()} == {("a", 2, 10, 20.0, 30)} and got.count() == 200
