"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str, cast: str = "double") -> Column:
    """The value as ``cast``, with NaN turned into null so averages skip it."""
    c = (F.col(c) if isinstance(c, str) else c).cast(cast)
    return F.when(~F.isnan(c), c)
