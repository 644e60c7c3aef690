"""Approximate queries against brute-force answers at their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from encore.functions import simplify_platform
from encore.plans import listening
from encore.plans.model import ListeningModel


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plays(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    m = ListeningModel(spark, source)
    rows = m.local.select("track_id", "username", "stream_date", "ms_played",
                          simplify_platform("platform").alias("p")).collect()
    return source, rows


def test_distinct_listeners_per_track_within_5_percent(spark, plays):
    source, rows = plays
    users, count = defaultdict(set), Counter()
    for r in rows:
        users[r.track_id].add(r.username)
        count[r.track_id] += 1
    got = {r.track_id: r for r in listening.approx_distinct_listeners(spark, source).collect()}
    assert set(got) == set(users)
    for t, r in got.items():
        assert r.plays == count[t]
        assert abs(r.listeners - len(users[t])) <= 0.05 * len(users[t])


def test_daily_active_listeners_within_3_percent(spark, plays):
    source, rows = plays
    users, count = defaultdict(set), Counter()
    for r in rows:
        users[r.stream_date].add(r.username)
        count[r.stream_date] += 1
    got = {r.stream_date: r for r in listening.approx_daily_active_listeners(spark, source).collect()}
    assert set(got) == set(users)
    for d, r in got.items():
        assert r.plays == count[d]
        assert abs(r.listeners - len(users[d])) <= 0.03 * len(users[d])


def test_play_length_quantiles_within_one_percent_of_rank(spark, plays):
    source, rows = plays
    groups = defaultdict(list)
    for r in rows:
        groups[r.p].append(r.ms_played)
    got = listening.approx_play_length_quantiles(spark, source).collect()
    assert {r.platform for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r.platform])
        n = len(vals)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, "returned value must be an ms_played value of the group"
            gap = 0 if lo <= want <= hi else min(abs(lo - want), abs(hi - want))
            assert gap <= 0.01 * n


def test_heavy_tracks_thresholds(spark, plays):
    source, rows = plays
    count = Counter(r.track_id for r in rows)
    n = len(rows)
    got = {r.track_id: r.est_plays for r in listening.approx_heavy_tracks(spark, source).collect()}
    for t, c in count.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - count[t]) <= 0.001 * n
