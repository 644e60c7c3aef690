"""Overlapping plays and recovered tracks on rows worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from encore.operators.concurrency import simultaneous_plays
from encore.operators.recovery import recover_unresolved_plays


def test_overlaps_join_over_midnight_and_count_each_play_once(spark):
    rows = [("ann", "2023-01-02T00:10:00Z", 1_200_000, "tv", "a"),    # 23:50 to 00:10
            ("ann", "2023-01-02T00:10:00Z", 1_200_000, "tv", "b"),    # the same play in another file
            ("ann", "2023-01-02T00:05:00Z", 600_000, "phone", "a"),   # 23:55 to 00:05
            ("ann", "2023-01-02T00:08:00Z", 180_000, None, "a"),      # 00:05 to 00:08, right after it
            ("ann", "2023-01-02T00:01:00Z", 0, "web", "a"),           # never ran
            ("bob", "2023-01-01T10:00:00Z", 60_000, "tv", "a"),
            ("bob", "2023-01-01T10:00:58Z", 60_000, "tv", "a")]       # two seconds of overlap
    plays = spark.createDataFrame(rows, "username string, ts string, ms_played long, platform string, source_file string")
    got = simultaneous_plays(plays).withColumns({c: F.date_format(F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col(c).cast("timestamp_ntz")), "dd HH:mm:ss")
        for c in ("overlap_start", "overlap_end")})
    assert [tuple(r) for r in got.collect()] == [("ann", "01 23:55:00", "02 00:08:00", 3, 2, 2)]
    assert simultaneous_plays(plays.limit(0)).count() == 0


def test_recovery_prefers_the_album_then_popularity(spark):
    day = datetime(2024, 1, 1)
    catalog = spark.createDataFrame(
        [("t1", day, "Blue  Moon", 10, ("Nights",), [("Ann",)]), ("t2", day, "blue moon", 90, ("Days",), [("ANN",)]),
         ("t3", day, "Blue Moon", 90, (None,), [("Ann",), (None,)]), ("t4", day, " ", 99, ("Days",), [("Ann",)])],
        "id string, fetched_at timestamp, name string, popularity long, album struct<name string>, "
        "artists array<struct<name string>>")
    music = spark.createDataFrame(
        [("x:local:1", "Blue Moon", "ann", "nights "), ("x:local:2", "Blue Moon", "ann", None),
         ("x:local:3", " ", "ann", "Days"), ("x:local:4", None, None, None), ("x:track:t1", "Blue Moon", "ann", None)],
        "track_uri string, track_name string, artist_name string, album_name string").withColumn("ms_played", F.lit(5))
    got = recover_unresolved_plays(music.union(music), catalog).collect()
    assert {r.track_uri[-1]: (r.match_id, r.plays, r.ms_played) for r in got} == {
        "1": ("t1", 2, 10), "2": ("t2", 2, 10), "3": (None, 2, 10), "4": (None, 2, 10)}
