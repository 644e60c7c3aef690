"""Hand-derived golden results on a tiny made-up history, and bad-input behaviour.

All plays, ids and catalogue records below are made up for the test. Expected
values were worked out by hand: they cover the year boundary in New York,
both daylight-saving changes, platform rule order, repeated rows, a podcast
play, shared credits, every release-date precision and missing features.
"""

import datetime as dt
import json

import pytest

from encore import schemas
from encore.operators.history import clean_history, raw_history
from encore.plans.tables import refresh_tables
from tests.golden import PLAYS, _play

def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Europe/Berlin"])
def test_golden_tables(spark, golden_dir, tmp_path, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        out = str(tmp_path / "model")
        counts = {r.table_name: r.row_count for r in refresh_tables(spark, golden_dir, out).collect()}
        def t(name):
            return spark.read.parquet(f"{out}/{name}")
        d = dt.date
        assert _rows(t("clean_history"), "track_id", "stream_date", "stream_time", "platform", "ms_played") == sorted([
            ("t1", d(2022, 12, 31), "23:59:59", "iPhone", 1000),
            ("t2", d(2023, 1, 1), "00:00:00", "Laptop", 2000),
            ("t1", d(2023, 3, 12), "01:59:59", "Laptop", 3000),
            ("t3", d(2023, 3, 12), "03:00:00", "Laptop", 0),
            ("t5", d(2023, 3, 26), "02:30:00", "Android (Samsung)", 7000),
            ("t4", d(2023, 11, 5), "01:30:00", "TV", 5000),
            ("t2", d(2023, 11, 5), "01:30:00", "Sonos", 6000),
            ("t2", d(2023, 11, 5), "01:30:00", "Sonos", 6000)])
        assert _rows(t("raw_history"), "track_id", "ts") == sorted(
            [(r.track_uri.split(":")[2], r.ts) for r in PLAYS if r.track_uri])
        assert _rows(t("tracks"), "track_id", "album_id", "ms_played", "discovery_date") == [
            ("t1", "b1", 4000, d(2022, 12, 31)), ("t2", "b1", 14000, d(2023, 1, 1)),
            ("t3", "b2", 0, d(2023, 3, 12)), ("t4", "b3", 5000, d(2023, 11, 5)),
            ("t5", "b2", 7000, d(2023, 3, 26))]
        assert _rows(t("artists"), "artist_id", "ms_played", "discovery_date") == [
            ("a1", 18000, d(2022, 12, 31)), ("a2", 11000, d(2022, 12, 31)), ("a3", 5000, d(2023, 11, 5))]
        assert _rows(t("albums"), "album_id", "ms_played", "discovery_date", "images", "release_year",
                     "release_month", "release_day") == [
            ("b1", 18000, d(2022, 12, 31), "b1-1", "2020", "03", "07"),
            ("b2", 7000, d(2023, 3, 12), "b2-0", "1999", "04", None),
            ("b3", 5000, d(2023, 11, 5), "b3-0", "1975", None, None)]
        assert _rows(t("track_artists"), "track_id", "artist_id") == [
            ("t1", "a1"), ("t1", "a2"), ("t2", "a1"), ("t3", "a2"), ("t4", "a3"), ("t5", "a2")]
        assert _rows(t("album_artists"), "album_id", "artist_id") == [
            ("b1", "a1"), ("b1", "a2"), ("b2", "a2"), ("b3", "a9")]
        assert _rows(t("artist_genres"), "artist_id", "genre") == [
            ("a1", "indie"), ("a1", "rock"), ("a2", "rock")]
        assert _rows(t("audio_features"), "track_id", "energy", "key", "mode", "tempo") == [
            ("t1", 0.5, 11, 1, 120.0), ("t2", 0.25, 1, 0, 100.0), ("t3", 1.0, -1, 1, 90.0)]
        assert _rows(t("artist_audio_features"), "artist_id", "energy", "key", "mode", "tempo") == [
            ("a1", 0.375, 6.0, 0.5, 110.0), ("a2", 0.75, 5.0, 1.0, 105.0)]
        assert _rows(t("album_audio_features"), "album_id", "energy", "key", "mode", "tempo") == [
            ("b1", 0.375, 6.0, 0.5, 110.0), ("b2", 1.0, -1.0, 1.0, 90.0)]
        assert counts["raw_history"] == counts["clean_history"] == 8
        assert sum(r[0] for r in t("artists").select("ms_played").collect()) == 34000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _plays(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYS)


def test_uri_with_two_tokens_fails(spark):
    with pytest.raises(Exception):
        raw_history(_plays(spark, [_play("2023-01-01T00:00:00Z", "a:b", 1, "osx")])).collect()


def test_uri_with_empty_third_token_gives_empty_id(spark):
    got = raw_history(_plays(spark, [_play("2023-01-01T00:00:00Z", "a:b:", 1, "osx")])).first()
    assert got.track_id == ""


@pytest.mark.parametrize("ts", ["2023-01-01T00:00:00.5Z", None, "2023-02-30T00:00:00Z", "2023-1-01T00:00:00Z"])
def test_bad_ts_fails_cleaning(spark, ts):
    with pytest.raises(Exception):
        clean_history(_plays(spark, [_play(ts, "svc:track:x", 1, "osx")])).collect()


def test_null_platform_stays_null(spark):
    got = clean_history(_plays(spark, [_play("2023-01-01T00:00:00Z", "svc:track:x", 1, None)])).first()
    assert got.platform is None


def test_release_parts_and_images_edge_cases(spark):
    from encore.functions import last_image_url, release_parts
    df = spark.createDataFrame(
        [("2020-03", "day", []), ("1999", "decade", [("u1", 1, 1)]), ("1999-04-05", "month", None)],
        "d string, p string, images array<struct<url:string,height:bigint,width:bigint>>")
    parts = release_parts("d", "p")
    got = df.select(*[v.alias(k) for k, v in parts.items()], last_image_url("images").alias("img")).collect()
    assert [tuple(r) for r in got] == [("2020", "03", None, None), (None, None, None, "u1"),
                                       ("1999", "04", None, None)]
