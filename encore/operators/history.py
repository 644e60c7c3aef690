"""Play history: music filter, track ids, local time and platform cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import DEFAULT_TZ, simplify_platform, track_id_from_uri
from encore.functions.clock import calendar_parts, local_datetime
from encore.schemas import EPISODE_COLUMNS, PRIVATE_COLUMNS

LOCAL_COLUMNS = ["datetime", "stream_date", "stream_time", "stream_year", "stream_month", "stream_day"]


def music_plays(plays: DataFrame) -> DataFrame:
    """Plays with a track URI (podcasts dropped), with ``track_id`` appended.

    Nothing else is filtered: repeats, zero-length, skipped and incognito plays
    stay. A URI with fewer than three tokens fails the job.
    """
    return plays.where(F.col("track_uri").isNotNull()).withColumn(
        "track_id", track_id_from_uri("track_uri")
    )


def raw_history(plays: DataFrame) -> DataFrame:
    """The raw history table: music plays without the podcast columns, ``track_id`` last.

    Every other column passes through, including the listener's name, IP address
    and user agent, which stay sensitive.
    """
    music = music_plays(plays)
    keep = [c for c in music.columns if c not in EPISODE_COLUMNS and c != "track_id"]
    return music.select(*keep, "track_id")


def localize(df: DataFrame, tz: str = DEFAULT_TZ, ts: str = "ts") -> DataFrame:
    """Append the local wall time of ``ts`` in ``tz`` and its calendar parts.

    A null or malformed ``ts`` fails the job. The wall time is computed in its
    own projection and the parts read it, so each row is parsed and converted
    once (Spark keeps the two projections apart rather than repeat the work).
    """
    with_local = df.withColumn("datetime", local_datetime(ts, tz))
    parts = calendar_parts("datetime")
    return with_local.select("*", *[parts[c].alias(c) for c in LOCAL_COLUMNS if c != "datetime"])


def clean_history(plays: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The clean history table: local calendar parts, simplified platforms,
    identifying and unused columns removed; other columns pass through."""
    return clean_from_raw(raw_history(plays), tz)


def clean_from_raw(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The clean history built from raw history rows (already filtered, with ``track_id``)."""
    raw = localize(raw, tz)
    keep = [c for c in raw.columns
            if c not in PRIVATE_COLUMNS and c not in LOCAL_COLUMNS and c != "track_id"]
    cols = [simplify_platform("platform").alias("platform") if c == "platform" else F.col(c)
            for c in keep]
    return raw.select(*cols, "track_id", *LOCAL_COLUMNS)


def local_plays(plays: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Music plays with ``track_id`` and local parts, every plays column kept.

    The common input of the per-listener reports; Catalyst prunes the columns a
    report does not use down to the Parquet scan.
    """
    return localize(music_plays(plays), tz)
