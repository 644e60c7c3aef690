"""Play timestamps: strict parsing and local calendar parts.

Export timestamps are UTC text such as ``2023-01-01T04:59:59Z``. Local parts
are computed from a zoneless (TIMESTAMP_NTZ) wall time, so no result depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/New_York"
# The one accepted timestamp shape, as a Spark datetime pattern.
TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_ts(ts: Column | str) -> Column:
    """True when ``ts`` is exactly ``yyyy-MM-ddTHH:mm:ssZ`` and names a real time; never null."""
    ts = _c(ts)
    real_date = F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce((F.length(ts) == 20) & ts.rlike(_TS_SHAPE) & real_date, F.lit(False))


def utc_wall_time(ts: Column | str) -> Column:
    """Parse a validated ``ts`` into a zoneless UTC wall time (null if invalid)."""
    ts = _c(ts)
    return F.when(is_valid_ts(ts), F.to_timestamp_ntz(ts, F.lit(TS_PATTERN)))


def strict_ts(ts: Column | str) -> Column:
    """Like :func:`utc_wall_time` but fails the job on a null or malformed ``ts``.

    The shape is checked with a regular expression; the parse then rejects
    dates that do not exist (it fails under ANSI mode, and gives null, caught
    here, otherwise).
    """
    ts = _c(ts)
    parsed = F.to_timestamp_ntz(ts, F.lit(TS_PATTERN))
    return F.when(ts.rlike(_TS_SHAPE) & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed or null play ts: "), F.coalesce(ts, F.lit("null"))))
    )


def play_instant(ts: Column | str) -> Column:
    """The play's end as a TIMESTAMP instant (``Z`` read as UTC), independent of the session zone."""
    return F.to_timestamp(_c(ts), "yyyy-MM-dd'T'HH:mm:ssXXX")


def local_parts(ts: Column | str, tz: str = DEFAULT_TZ, strict: bool = True) -> dict[str, Column]:
    """Local wall time of ``ts`` in ``tz`` and its calendar parts, keyed by output column name."""
    utc = strict_ts(ts) if strict else utc_wall_time(ts)
    return calendar_parts(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))


def calendar_parts(local: Column | str) -> dict[str, Column]:
    """Date, ``HH:mm:ss`` text and year, month and day of a zoneless wall time."""
    local = _c(local)
    return {
        "datetime": local,
        "stream_date": local.cast("date"),
        "stream_time": F.format_string("%02d:%02d:%02d", F.hour(local), F.minute(local),
                                       F.second(local)),
        "stream_year": F.year(local),
        "stream_month": F.month(local),
        "stream_day": F.dayofmonth(local),
    }


def local_datetime(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local wall time of ``ts`` in ``tz`` (fails on a malformed ``ts``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), strict_ts(ts))


def local_date(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of ``ts`` in ``tz`` (fails on a malformed ``ts``)."""
    return local_datetime(ts, tz).cast("date")
