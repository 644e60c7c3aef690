"""A tiny made-up listening history and catalogue with hand-derived results.

All plays, ids and catalogue records here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import Row

from encore import schemas

FETCHED = dt.datetime(2024, 1, 1, 12, 0, 0)


def _play(ts, uri, ms, platform, source="f0", episode=None):
    values = {f: None for f, _ in schemas.EXPORT_RECORD_FIELDS}
    values.update(ts=ts, track_uri=uri, ms_played=ms, platform=platform, username="listener",
                  episode_name=episode, conn_country="SE", skipped=False, shuffle=True)
    return Row(**values, source_file=source)


PLAYS = [
    _play("2023-03-12T06:59:59Z", "svc:track:t1", 3000, "osx"),
    _play("2023-01-01T04:59:59Z", "svc:track:t1", 1000, "iOS (iPhone14,2)"),
    _play("2023-01-01T05:00:00Z", "svc:track:t2", 2000, "OS X 12.6"),
    _play("2023-03-12T07:00:00Z", "svc:track:t3", 0, "samsung Windows 10"),
    _play("2023-11-05T06:30:00Z", "svc:track:t2", 6000, "sonos_one"),
    _play("2023-11-05T06:30:00Z", "svc:track:t2", 6000, "sonos_one", "f1"),
    _play("2023-11-05T05:30:00Z", "svc:track:t4", 5000, "sonos via samsung_tv", "f1"),
    _play("2023-03-26T06:30:00Z", "svc:track:t5:extra", 7000, "Android (Samsung)", "f1"),
    _play("2023-06-01T12:00:00Z", None, 9000, "osx", "f1", episode="e1"),
]

TRACKS = {"t1": ("b1", ["a1", "a2"]), "t2": ("b1", ["a1"]), "t3": ("b2", ["a2"]),
          "t4": ("b3", ["a3"]), "t5": ("b2", ["a2"]), "t6": ("b2", ["a2"])}
ARTISTS = {"a1": ["rock", "indie"], "a2": ["rock"], "a3": []}
ALBUMS = {"b1": ("2020-03-07", "day", ["b1-0", "b1-1"], ["a1", "a2"]),
          "b2": ("1999-04", "month", ["b2-0"], ["a2"]),
          "b3": ("1975", "year", ["b3-0"], ["a9"])}
FEATURES = {"t1": (0.5, 11, 1, 120.0), "t2": (0.25, 1, 0, 100.0), "t3": (1.0, -1, 1, 90.0),
            "t6": (0.0, 4, 0, 200.0)}


def write_golden(spark, d: str) -> str:
    """Write the made-up source tables into folder ``d``."""
    spark.createDataFrame(PLAYS, schemas.PLAYS).write.parquet(f"{d}/plays.parquet")
    tracks = [(t, FETCHED, f"name-{t}", (b, f"album-{b}", "album"), [(a, f"artist-{a}") for a in arts],
               40 + i, 1, i + 1, i % 2 == 0, 1000 * (i + 1), (f"web-{t}",))
              for i, (t, (b, arts)) in enumerate(TRACKS.items())]
    spark.createDataFrame(tracks, schemas.TRACK_CATALOG).write.parquet(f"{d}/track_catalog.parquet")
    artists = [(a, FETCHED, f"artist-{a}", 50 + i, (100 * (i + 1),), g, (f"web-{a}",))
               for i, (a, g) in enumerate(ARTISTS.items())]
    spark.createDataFrame(artists, schemas.ARTIST_CATALOG).write.parquet(f"{d}/artist_catalog.parquet")
    albums = [(b, FETCHED, f"album-{b}", "album", 10 + i, 60 + i, [(u, 64, 64) for u in imgs], rd, p,
               [(a, f"artist-{a}") for a in arts], "label", (f"web-{b}",))
              for i, (b, (rd, p, imgs, arts)) in enumerate(ALBUMS.items())]
    spark.createDataFrame(albums, schemas.ALBUM_CATALOG).write.parquet(f"{d}/album_catalog.parquet")
    feats = [(t, FETCHED, 0.1, 0.2, e, 0.3, 0.4, 0.5, 0.6, k, m, 4, tempo, -7.0, 1000, f"url-{t}")
             for t, (e, k, m, tempo) in FEATURES.items()]
    spark.createDataFrame(feats, schemas.FEATURE_CATALOG).write.parquet(f"{d}/feature_catalog.parquet")
    return d
