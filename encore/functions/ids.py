"""Catalogue ids carried inside play URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uri_token_count(uri: Column) -> Column:
    """Number of ``:``-separated tokens (empty tokens count)."""
    return F.size(F.split(uri, ":", -1))


def track_id_from_uri(uri: Column | str, strict: bool = True) -> Column:
    """Third ``:``-separated token of a track URI, text and case kept.

    ``svc:track:X:ctx`` gives ``X`` and ``a:b:`` gives ``''``. With ``strict``, a
    non-null URI with fewer than three tokens fails the job; otherwise it gives null.
    """
    uri = F.col(uri) if isinstance(uri, str) else uri
    parts = F.split(uri, ":", -1)
    third = F.get(parts, 2)
    if not strict:
        return third
    return F.when(uri.isNull() | (F.size(parts) >= 3), third).otherwise(
        F.raise_error(F.concat(F.lit("track URI with fewer than three tokens: "), uri))
    )
