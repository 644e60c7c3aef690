"""Album release dates and images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_parts(date: Column | str, precision: Column | str) -> dict[str, Column]:
    """Split a partial release date into string parts by its precision.

    ``year`` copies the whole date into ``release_year``; ``month`` sets year and
    month; ``day`` sets all three. A missing token gives null, and any other or
    null precision gives three nulls.
    """
    d = F.col(date) if isinstance(date, str) else date
    p = F.col(precision) if isinstance(precision, str) else precision
    parts = F.split(d, "-", -1)
    return {
        "release_year": F.when(p == "year", d).when(p.isin("month", "day"), F.get(parts, 0)),
        "release_month": F.when(p.isin("month", "day"), F.get(parts, 1)),
        "release_day": F.when(p == "day", F.get(parts, 2)),
    }


def last_image_url(images: Column | str) -> Column:
    """URL of the last image in the list, null for an empty or null list."""
    imgs = F.col(images) if isinstance(images, str) else images
    return F.get(imgs, F.size(imgs) - 1)["url"]
