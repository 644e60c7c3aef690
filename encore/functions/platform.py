"""Simplified platform names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring rules for simplifying device text, in the order they are tried:
# (case-sensitive needle, simplified name). The first matching rule wins.
PLATFORM_RULES = [
    ("iPhone", "iPhone"),
    ("OS X", "Laptop"),
    ("osx", "Laptop"),
    ("Windows", "Laptop"),
    ("samsung", "TV"),
    ("sonos", "Sonos"),
]


def simplify_platform(platform: Column | str, rules: list[tuple[str, str]] = PLATFORM_RULES) -> Column:
    """Apply ordered substring rules; unmatched text stays as it is and null stays null."""
    p = F.col(platform) if isinstance(platform, str) else platform
    out = None
    for needle, label in rules:
        cond = p.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return p if out is None else out.otherwise(p)
