"""Model jobs: cluster properties by brute force, held-out accuracy on made-up signals."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import learn
from encore.plans import learn as jobs
from encore.plans import learn_sql
from encore.plans.model import ListeningModel
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_are_a_lloyd_fixed_point(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    got = jobs.audio_feature_clusters(spark, source)
    feats = ListeningModel(spark, source).audio_features
    rows = got.join(feats, "track_id").select("track_id", "cluster", "distance", *learn.SOUND).collect()
    pts = [r for r in rows if all(r[c] is not None and not math.isnan(r[c]) for c in learn.SOUND)]
    assert len(pts) == len(rows) == got.count()
    distinct = {tuple(r[c] for c in learn.SOUND) for r in pts}
    k = min(8, len(distinct))
    clusters = {r.cluster for r in pts}
    assert clusters == set(range(k))
    x = np.array([[r[c] for c in learn.SOUND] for r in pts])
    lab = np.array([r.cluster for r in pts])
    centers = np.array([x[lab == i].mean(axis=0) for i in range(k)])
    d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(pts)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, [r.distance for r in pts], atol=1e-9)


@pytest.mark.parametrize("most", [1000, 100_000])
def test_points_near_borders_decide_many_cluster_rounds(spark, most):
    # Made-up points without clear clusters, which take many rounds to settle.
    x = np.random.default_rng(3).normal(size=(6000, 2))
    points = learn.training_set(spark.createDataFrame(x.tolist(), "x double, y double"))
    plain = centers = x[:4]
    shifts = []
    while not shifts or shifts[-1] > 1e-12:
        own = ((x[:, None] - plain) ** 2).sum(axis=2).argmin(axis=1)
        plain, before = np.array([x[own == i].mean(axis=0) for i in range(4)]), plain
        shifts.append(np.abs(plain - before).max())
    calls = 0
    while calls == 0 or np.abs(centers - before).max() > 1e-12:
        centers, before, calls = np.array(learn._advance(points, centers.tolist(), ["x", "y"], most)), centers, calls + 1
    assert np.allclose(centers, plain, atol=1e-9)
    assert calls < len(shifts) / 2


def test_skip_model_learns_a_made_up_signal(spark):
    # Made-up plays: the skip chance rises with track energy and on shuffle.
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        energy = rnd.random()
        hour = float(rnd.randrange(24))
        shuffle = float(rnd.random() < 0.5)
        p = 1 / (1 + math.exp(-(6 * (energy - 0.5) + 1.5 * shuffle - 1)))
        skipped = 1.0 if rnd.random() < p else 0.0
        rows.append((f"u{i % 20}", f"t{i}", f"k{i % 50}", skipped, "Laptop", "clickrow", shuffle, 0.0,
                     hour, 1.0 + i % 7, *[rnd.random() for _ in range(2)], energy,
                     *[rnd.random() for _ in range(4)], 120.0, -8.0))
    cols = ["username", "ts", "track_id", "label", "platform_group", "reason_start", "shuffle",
            "offline", "hour", "weekday", "acousticness", "danceability", "energy",
            "instrumentalness", "liveness", "speechiness", "valence", "tempo", "loudness"]
    df = spark.createDataFrame(rows, cols)
    out = learn.skip_predictions(df)
    test = out.where(F.col("split") == "test").collect()
    assert out.count() == len(rows)
    pos = [r.skip_probability for r in test if r.skipped]
    neg = [r.skip_probability for r in test if not r.skipped]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.8


def test_recommendations_skip_played_tracks(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    recs = jobs.track_recommendations(spark, source)
    m = ListeningModel(spark, source)
    played = m.local.select("username", "track_id").distinct()
    assert recs.join(played, ["username", "track_id"]).count() == 0
    per = {r.username: r.n for r in recs.groupBy("username").agg(F.count("*").alias("n")).collect()}
    n_tracks = m.catalog_tracks.count()
    heard = {r.username: r.n for r in played.join(m.tracks.select("track_id"), "track_id")
             .groupBy("username").agg(F.count("*").alias("n")).collect()}
    for user, h in heard.items():
        assert per.get(user, 0) == min(10, n_tracks - h)


def test_unheard_tracks_are_recommended_by_their_sound(spark):
    # Made-up listeners: half play loud tracks, half quiet ones; a third of the tracks was never played.
    rnd = random.Random(8)
    tracks = [(f"t{i:03d}", *[i % 2 * 0.8 + rnd.random() * 0.2 for _ in learn.MEASURES]) for i in range(240)]
    tracks.append(("unknown", *[None] * len(learn.MEASURES)))
    candidates = spark.createDataFrame(tracks, "track_id string, " + ", ".join(f"{m} double" for m in learn.MEASURES))
    plays = [(f"u{u:02d}", f"t{i:03d}", rnd.randrange(300_000)) for u in range(40) for i in range(160)
             if i % 2 == u % 2 and rnd.random() < 0.5]
    plays.append(("silent", "t000", 0))
    listened = spark.createDataFrame(plays, "username string, track_id string, ms_played long")
    got = learn.recommend_tracks(listened, candidates, k=60).collect()
    assert len(got) == len({(r.username, r.track_id) for r in got}) == 41 * 60
    unheard = [r for r in got if r.track_id >= "t160" and r.track_id != "unknown" and r.username != "silent"]
    alike = sum(int(r.track_id[1:]) % 2 == int(r.username[1:]) % 2 for r in unheard)
    assert len(unheard) > 400 and alike > 0.9 * len(unheard)
    everything = learn.recommend_tracks(listened, candidates, k=1000)
    assert everything.count() == 41 * 241 - len(plays)
    assert learn.recommend_tracks(listened, candidates.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_are_measured_against_the_most_popular_tracks(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    got = jobs.recommendation_quality(spark, source)
    rows = spark.createDataFrame(got.collect(), got.schema)
    assert_same(rows.drop("hits"), duck(source), learn_sql.POPULAR_RECOMMENDATIONS_SQL)
    total = rows.agg(F.sum("hits").alias("hits"), F.sum("popular_hits").alias("popular")).first()
    assert 2 * total.hits >= total.popular


def test_genre_classifier_held_out_accuracy(spark):
    # Made-up artist profiles: three genres separated by energy and valence.
    rnd = random.Random(5)
    centers = {"metal": (0.9, 0.2), "pop": (0.6, 0.9), "ambient": (0.1, 0.3)}
    prof, gen = [], []
    for i in range(300):
        g = list(centers)[i % 3]
        e, v = centers[g]
        prof.append((f"a{i}", e + rnd.gauss(0, 0.05), v + rnd.gauss(0, 0.05), rnd.random()))
        if i % 5:
            gen.append((f"a{i}", g))
    profiles = spark.createDataFrame(prof, "artist_id string, energy double, valence double, tempo double")
    genres = spark.createDataFrame(gen, "artist_id string, genre string")
    pred = learn.predict_genres(profiles, genres, top=1).collect()
    truth = {f"a{i}": list(centers)[i % 3] for i in range(300) if i % 5 == 0}
    assert {r.artist_id for r in pred} == set(truth)
    acc = sum(r.genre == truth[r.artist_id] for r in pred) / len(pred)
    assert acc > 0.9


def test_skip_rows_keep_plays_without_features_and_repeats_together(spark, data_dir):
    m = ListeningModel(spark, f"{data_dir}/sf0.01")
    flagged = m.local.where("skipped is not null")
    rows = learn.skip_training_rows(flagged.unionByName(flagged), m.catalog_features)
    scored = learn.skip_predictions(rows)
    assert scored.count() == 2 * flagged.count()
    assert scored.where("skip_probability is null").count() == 0
    assert scored.groupBy("username", "ts", "track_id").agg({"split": "min"}).count() == (
        scored.select("username", "ts", "track_id", "split").distinct().count())


def test_skip_quality_counts_held_out_plays_and_beats_guessing(spark, data_dir):
    rows = jobs.skip_model_quality(spark, f"{data_dir}/sf0.01").collect()
    held = ListeningModel(spark, f"{data_dir}/sf0.01").local.where("skipped is not null and stream_year >= 2024")
    assert sum(r.plays for r in rows) == held.count()
    assert sum(r.skips for r in rows) == held.where("skipped").count()
    assert sum(r.plays * r.log_loss for r in rows) <= 1.1 * sum(r.plays * r.base_log_loss for r in rows)


def _skip_rows(spark):
    """Made-up plays whose platform and start reason are at times empty or null; repeats over two years."""
    reasons, platforms = ["", "clickrow", "trackdone"], ["", "Laptop", None]
    rows = [(f"u{i % 5}", f"t{i}", f"k{i % 9}", float(i % 3 == 0), platforms[i % 3], reasons[i // 3 % 3], 0.0, 0.0, float(i % 24),
             1.0 + i % 7, 2023 + i % 2, *[i % 10 / 10] * len(learn.MEASURES)) for i in range(360)]
    return spark.createDataFrame(rows, "username string, ts string, track_id string, label double, platform_group string, "
                                 "reason_start string, shuffle double, offline double, hour double, weekday double, stream_year int, "
                                 + ", ".join(f"{m} double" for m in learn.MEASURES))


def test_skip_quality_of_platforms_without_a_name(spark):
    got = learn.skip_model_quality(_skip_rows(spark), F.col("stream_year") == 2024).collect()
    assert {r.platform: r.plays for r in got} == {"": 60, "Laptop": 60, None: 60}


def test_skip_prediction_scores_plays_without_a_start_reason(spark):
    got = learn.skip_predictions(_skip_rows(spark)).collect()
    assert len(got) == 360 and all(0 < r.skip_probability < 1 for r in got)


def test_ranking_quality_equals_all_pairs(spark):
    # Made-up scores with many ties and a platform that is null.
    rnd = random.Random(3)
    rows = [(rnd.choice(["tv", None]), float(rnd.random() < 0.4), rnd.randrange(40) / 40) for _ in range(500)]
    rows.append(("web", 1.0, 0.5))
    got = learn.ranking_quality(spark.createDataFrame(rows, "platform string, label double, p double")).collect()
    for r in got:
        up = [p for f, y, p in rows if f == r.platform and y == 1]
        down = [p for f, y, p in rows if f == r.platform and y == 0]
        pairs = [(a > b) + (a == b) / 2 for a in up for b in down]
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    assert len(got) == 3


def test_recommendations_score_few_tracks_for_each_listener(spark, monkeypatch):
    # Made-up listeners with a few popular tracks in common; most tracks were never played.
    scored = spark.sparkContext.accumulator(0)

    class Counted(learn.Product):
        @staticmethod
        def of(at, points):
            scored.add(len(at) * len(points))
            return -(at @ points.T)

    monkeypatch.setattr(learn, "Product", Counted)
    rnd = random.Random(2)
    tracks = [(f"t{i:04d}", *[rnd.random() for _ in learn.MEASURES]) for i in range(6000)]
    candidates = spark.createDataFrame(tracks, "track_id string, " + ", ".join(f"{m} double" for m in learn.MEASURES))
    plays = {(f"u{u}", f"t{int(300 * rnd.random() ** 2):04d}"): rnd.randrange(300_000) for u in range(50) for _ in range(40)}
    listened = spark.createDataFrame([(*key, ms) for key, ms in plays.items()], "username string, track_id string, ms_played long")
    assert learn.recommend_tracks(listened, candidates, k=5).count() == 50 * 5
    assert 0 < scored.value < 0.5 * 50 * 6000
