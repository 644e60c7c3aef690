"""Co-occurrence and listener similarity against brute force on small made-up histories."""

from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from encore.operators import overlap
from encore.operators.overlap import listener_similarity, top_together


@pytest.mark.parametrize("list_items", [3, 1000])
def test_top_together_counts_each_basket_once(spark, list_items):
    """One basket holds every item, so that with short lists it is split."""
    rng = np.random.default_rng(4)
    rows = {(f"t{i}", "all") for i in range(40)} | {
        (f"t{i}", f"d{d}") for i, d in zip(rng.zipf(1.5, 300) % 40, rng.integers(0, 60, 300))}
    baskets = {}
    for item, basket in rows:
        baskets.setdefault(basket, []).append(item)
    together = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    want = set()
    for item in {a for a, _ in together}:
        others = sorted((-n, b) for (a, b), n in together.items() if a == item)
        want |= {(item, rank, other, -n) for rank, (n, other) in enumerate(others[:5], 1)}
    table = spark.createDataFrame([*rows, *list(rows)[:20], (None, "all"), ("t1", None)], "t string, day string")
    assert {tuple(r) for r in top_together(table, "t", "day", 5, list_items).collect()} == want


def test_listener_similarity_matches_brute_force(spark):
    """A hit artist reaches nearly everyone, some listeners have equal sets, and one shares nothing."""
    rng = np.random.default_rng(9)
    sets = {f"u{u:03d}": {int(a) for a in rng.zipf(1.4, rng.integers(1, 12)) % 50} | {1} for u in range(90)}
    sets |= {f"same{i}": {1, 2, 3} for i in range(8)} | {"alone": {99}, "few": {7, 98}}
    plays = spark.createDataFrame([(u, f"track{a}") for u, s in sets.items() for a in s] + [(None, "track1")],
                                  "username string, track_id string")
    credits = spark.createDataFrame([(f"track{a}", f"a{a}") for a in range(100)], "track_id string, artist_id string")
    for k in (3, 10):
        want = set()
        for u, own in sets.items():
            others = sorted((-Fraction(len(own & s), len(own | s)), o) for o, s in sets.items() if o != u and own & s)
            want |= {(u, rank, o, float(-f), len(own & sets[o])) for rank, (f, o) in enumerate(others[:k], 1)}
        assert {tuple(r) for r in listener_similarity(plays, credits, k).collect()} == want


def test_similar_listeners_are_found_across_many_blocks(spark, monkeypatch):
    """Made-up listeners with one hit artist in common, in blocks of three: only the closest few of each block travel on."""
    monkeypatch.setattr(overlap, "BLOCK_LISTENERS", 3)
    rng = np.random.default_rng(5)
    sets = {f"u{u:02d}": {int(a) for a in rng.integers(2, 30, 6)} | {1} for u in range(40)}
    plays = spark.createDataFrame([(u, f"track{a}") for u, s in sets.items() for a in s], "username string, track_id string")
    credits = spark.createDataFrame([(f"track{a}", f"a{a}") for a in range(30)], "track_id string, artist_id string")
    got = listener_similarity(plays, credits, 4).collect()
    for u, own in sets.items():
        others = sorted((-Fraction(len(own & s), len(own | s)), o) for o, s in sets.items() if o != u)
        assert [r.other for r in sorted(got, key=lambda r: r["rank"]) if r.username == u] == [o for _, o in others[:4]]
