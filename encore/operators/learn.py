"""Models over listening data: sound clusters, skip prediction, recommendations, genres.

Training runs on Spark ML; inputs are built with DataFrame joins and
aggregations. Ids are turned into dense integers with a distributed index,
never by gathering the id vocabulary on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import nan_to_null, simplify_platform
from encore.operators.indexing import with_global_index
from encore.operators.playlists import Product, nearest_unplayed
from encore.session import materialize

SOUND = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness",
         "valence"]
MEASURES = SOUND + ["tempo", "loudness"]
CATEGORIES = ["platform_group", "reason_start"]


# Fitting reads its input many times: compute the upstream joins and aggregations once.
training_set = materialize


def _valid(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(c))
    return df


def _sq_dist(center: list[float], cols: list[str]) -> F.Column:
    terms = [F.pow(F.col(c) - F.lit(float(x)), 2) for c, x in zip(cols, center)]
    return sum(terms[1:], terms[0])


def _assign(points: DataFrame, centers: list[list[float]], cols: list[str]) -> DataFrame:
    best = F.least(*[F.struct(_sq_dist(c, cols).alias("d"), F.lit(i).alias("k"))
                     for i, c in enumerate(centers)])
    return points.withColumn("_best", best).select(
        "*", F.col("_best.k").alias("cluster"), F.sqrt(F.col("_best.d")).alias("distance")).drop("_best")


def _advance(points: DataFrame, centers: list[list[float]], cols: list[str], most: int = 100_000) -> list[list[float]]:
    """``centers`` after as many k-means rounds as the points nearest to a border between clusters can decide.

    A point changes its cluster only when the centres have moved by half of what its second nearest centre is
    farther away than its nearest. Up to about ``most`` points with the smallest such margins are read; all
    others count as sums until a centre has moved that far.
    """
    squares = F.sort_array(F.array(*[_sq_dist(c, cols) for c in centers]))
    placed = _assign(points, centers, cols).withColumn("margin", F.sqrt(squares[1]) - F.sqrt(squares[0]))
    count = points.count()
    reach = placed.approxQuantile("margin", [most / count], 0.001)[0] if count > most else float("inf")
    border = F.col("margin") < reach
    counts, sums = np.zeros(len(centers)), np.zeros((len(centers), len(cols)))
    for r in placed.where(~border).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols]).collect():
        counts[r["cluster"]], sums[r["cluster"]] = r["n"], [r[c] for c in cols]
    near = placed.where(border).select(*cols).toPandas().to_numpy(float)
    start = now = np.array(centers)
    while 2 * np.sqrt(((now - start) ** 2).sum(axis=1)).max() < reach:
        own = ((now ** 2).sum(axis=1) - 2 * near @ now.T).argmin(axis=1)
        n = counts + np.bincount(own, minlength=len(now))
        total = sums + np.stack([np.bincount(own, weights=x, minlength=len(now)) for x in near.T], axis=1)
        before, now = now, np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], now)
        if np.abs(now - before).max() < 1e-12:
            break
    return now.tolist()


def sound_clusters(audio_features: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster tracks by their seven 0-1 sound measures into k groups.

    k-means|| with Spark ML's own Lloyd iterations (run to a standstill) gives
    the centres; DataFrame rounds then confirm, or finish, the fixed point:
    the centres are the means of their points and every point sits in a
    nearest cluster. Between them, the points near a border between clusters
    decide many rounds at once. A cluster that empties is
    restarted at the point farthest from its centre. Centres are k x 7
    numbers, so they travel to the executors inside the plan.
    """
    points = training_set(_valid(audio_features.select("track_id", *SOUND), SOUND))
    distinct = points.select(*SOUND).distinct().count()
    k = min(k, distinct)
    if k == 0:
        return points.select("track_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=SOUND, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(points, centers, SOUND)
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SOUND]).collect()
        new = [list(c) for c in centers]
        got = {r["cluster"]: [r[c] for c in SOUND] for r in means}
        for i in range(k):
            if i in got:
                new[i] = got[i]
            else:
                far = assigned.orderBy(F.desc("distance"), "track_id").select(*SOUND).first()
                new[i] = [far[c] for c in SOUND]
        shift = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if shift < 1e-12 and len(got) == k:
            break
        if k > 1 and len(got) == k:
            centers = _advance(points, centers, SOUND)
    return _assign(points, centers, SOUND).select("track_id", F.col("cluster").cast("int"), "distance")


def skip_training_rows(local: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Every play with a recorded skip flag, its track's sound (null if unknown) and context features."""
    feats = audio_features.select("track_id", *[nan_to_null(c).alias(c) for c in MEASURES])
    return (local.where(F.col("skipped").isNotNull())
            .select("username", "ts", "track_id", F.col("skipped").cast("double").alias("label"),
                    simplify_platform("platform").alias("platform_group"),
                    F.coalesce("reason_start", F.lit("unknown")).alias("reason_start"),
                    F.coalesce(F.col("shuffle").cast("double"), F.lit(0.0)).alias("shuffle"),
                    F.coalesce(F.col("offline").cast("double"), F.lit(0.0)).alias("offline"),
                    F.hour("datetime").cast("double").alias("hour"),
                    F.dayofweek("datetime").cast("double").alias("weekday"), "stream_year")
            .join(feats, "track_id", "left"))


def skip_model(train: DataFrame) -> Pipeline:
    cats = CATEGORIES
    nums = MEASURES + [f"{c}_missing" for c in MEASURES] + ["shuffle", "offline", "hour", "weekday"]
    stages = [StringIndexer(inputCols=[f"{c}_name" for c in cats], outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats]),
              VectorAssembler(inputCols=nums, outputCol="nums"),
              StandardScaler(inputCol="nums", outputCol="nums_s", withMean=True),
              VectorAssembler(inputCols=["nums_s"] + [f"{c}_v" for c in cats], outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def scored_plays(rows: DataFrame, held_out: Column) -> DataFrame:
    """Every play with its ``skip_probability``, from a model of those that are not ``held_out`` (split ``test``).

    A measure that the track lacks is marked in ``<measure>_missing``; its 0 then
    carries no meaning of its own, as the model weighs the mark. Without any play
    to learn from, every probability is one half.
    """
    marks = {f"{c}_missing": F.col(c).isNull().cast("double") for c in MEASURES}
    # Spark ML names a feature after each category, and a name must not be empty as a category may be.
    names = {f"{c}_name": F.concat(F.lit("="), c) for c in CATEGORIES}
    rows = rows.withColumns(marks | names).na.fill(0.0, MEASURES)
    rows = training_set(rows.withColumn("split", F.when(held_out, "test").otherwise("train")))
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        return rows.withColumn("skip_probability", F.lit(0.5))
    return skip_model(train).transform(rows).withColumn("skip_probability", vector_to_array("probability")[1])


def skip_predictions(rows: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Train on a random share of plays and score every play, marking the held-out ones.

    The share is drawn by a hash of the play, so repeats of a play stay on one side.
    """
    draw = F.pmod(F.xxhash64("username", "ts", "track_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    return scored_plays(rows, draw < test_share).select(
        "username", "ts", "track_id", F.col("label").cast("boolean").alias("skipped"), "split", "skip_probability")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """(platform, auc) of ``scored`` (platform, label, p): how often a skipped play scores above an unskipped one.

    Equal scores are counted together first. The scores are then ranked over
    many tasks: each numbers its own range, and the ranges' totals, one row for
    each task and platform, say how many unskipped plays lie below it.
    """
    counts = (scored.groupBy("platform", "p")
              .agg(F.sum("label").alias("skips"), F.sum(1 - F.col("label")).alias("others")))
    dealt = materialize(counts.repartitionByRange("platform", "p").withColumn("part", F.spark_partition_id()))
    ranges = (dealt.groupBy("platform", "part")
              .agg(F.sum("others").alias("range_others"))
              .withColumn("below_range", F.sum("range_others").over(Window.partitionBy("platform").orderBy("part"))
                          - F.col("range_others"))
              .withColumnsRenamed({"platform": "range_platform", "part": "range"}))
    within = F.sum("others").over(Window.partitionBy("platform", "part").orderBy("p")) - F.col("others")
    same = F.col("platform").eqNullSafe(F.col("range_platform")) & (F.col("part") == F.col("range"))
    ranked = (dealt.withColumn("below", within).join(ranges, same)
              .select("platform", "skips", "others", (F.col("below") + F.col("below_range")).alias("below")))
    wins = F.sum(F.col("skips") * (F.col("below") + F.col("others") / 2))
    pairs = F.sum("skips") * F.sum("others")
    return ranked.groupBy("platform").agg(F.when(pairs > 0, wins / pairs).alias("auc"))


def skip_model_quality(rows: DataFrame, held_out: Column) -> DataFrame:
    """Per platform: AUC and log-loss on the held-out plays, next to guessing the training plays' skipped share."""
    scored = scored_plays(rows, held_out).select(
        F.col("platform_group").alias("platform"), "label", "split", F.col("skip_probability").alias("p"))
    scored = materialize(scored)
    share = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    test = scored.where(F.col("split") == "test")

    def loss(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.avg(-F.ln(F.when(F.col("label") == 1, p).otherwise(1 - p)))

    losses = test.groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("label").cast("bigint").alias("skips"),
        loss(F.col("p")).alias("log_loss"), loss(F.lit(share).cast("double")).alias("base_log_loss"))
    auc = ranking_quality(test).withColumnRenamed("platform", "ranked_platform")
    return (losses.join(auc, F.col("platform").eqNullSafe(F.col("ranked_platform")))
            .select("platform", "plays", "skips", "auc", "log_loss", "base_log_loss"))


def dense_ids(df: DataFrame, col: str, name: str) -> DataFrame:
    """(col, name): each distinct value of ``col`` numbered 0..n-1 by a distributed index."""
    return with_global_index(df.select(col).distinct(), name, col).withColumn(name, F.col(name).cast("int"))


def sound_groups(tracks: DataFrame, groups: int = 16) -> DataFrame:
    """(track_id, group): for each audio measure of ``tracks``, the quantile range that the track lies in, as one number.

    Tracks without a measure share one group for it, so every track is in as many groups as there are measures.
    """
    known = tracks.select("track_id", *[nan_to_null(m).alias(m) for m in MEASURES])
    borders = known.approxQuantile(MEASURES, [i / groups for i in range(1, groups)], 0.01)

    def place(measure: str, values: list[float]) -> Column:
        above = sum((F.when(F.col(measure) > v, 1).otherwise(0) for v in set(values)), F.lit(0))
        return F.when(F.col(measure).isNull(), groups).otherwise(above)

    numbers = [place(m, v) + i * (groups + 1) for i, (m, v) in enumerate(zip(MEASURES, borders))]
    return known.select("track_id", F.explode(F.array(*numbers)).alias("group"))


def recommend_tracks(listener_tracks: DataFrame, candidates: DataFrame, k: int = 10, rank: int = 8, seed: int = 5,
                     sound_weight: float = 0.02) -> DataFrame:
    """Top-k unplayed candidate tracks per listener, from listening time and from how the tracks sound.

    ``listener_tracks`` holds (username, track_id, ms_played), ``candidates`` every track that may be
    recommended, with its audio measures. The model is implicit-feedback ALS, whose confidence is log1p of
    minutes listened. Beside the listeners, each group of tracks that sound alike takes part as one more
    listener who played them all, for ``sound_weight``. So tracks that nobody has played have a place near
    those that sound like them.

    Each listener is scored against the tracks of only those parts of the model's space that can hold one of
    their best k. Every list holds k tracks if that many are unplayed.
    Without any play of a candidate there are no lists.
    """
    candidates = training_set(candidates)
    users = training_set(dense_ids(listener_tracks, "username", "u"))
    items = training_set(dense_ids(candidates, "track_id", "i"))
    heard = F.log1p(F.greatest("ms_played", F.lit(0)) / 60000.0) + 0.01  # a play of no length still counts a little
    ratings = training_set(listener_tracks.join(users, "username").join(items, "track_id").select("u", "i", heard.alias("r")))
    if ratings.isEmpty():
        return listener_tracks.sparkSession.createDataFrame([], "username string, rank int, track_id string, score float")
    # Groups are numbered below zero, apart from the listeners.
    sound = (sound_groups(candidates).join(items, "track_id")
             .select((-1 - F.col("group")).alias("u"), "i", F.lit(sound_weight).alias("r")))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank, maxIter=10, regParam=0.3,
                alpha=1.0, seed=seed, coldStartStrategy="drop").fit(ratings.unionByName(sound))
    factors = [f"factor_{n}" for n in range(rank)]
    places = [F.col("features")[n].alias(f) for n, f in enumerate(factors)]
    tracks = model.itemFactors.join(items, F.col("id") == F.col("i")).select("track_id", *places)
    listeners = model.userFactors.join(users, F.col("id") == F.col("u")).select("username", *places)
    top = nearest_unplayed(tracks, factors, listeners, listener_tracks.select("username", "track_id"), k, Product)
    return top.select("username", "rank", "track_id", (-F.col("distance")).cast("float").alias("score"))


def recommendation_quality(earlier: DataFrame, later: DataFrame, candidates: DataFrame, k: int = 50) -> DataFrame:
    """How many tracks that each listener first heard later were on their list, and on a list of the most played tracks.

    ``earlier`` and ``later`` hold (username, track_id, ms_played) of candidate tracks; only ``earlier`` makes the lists.
    The list of most played tracks leaves out those that the listener had played. It is never built: a new track of
    overall place p is on it if at most k of the first p tracks were unplayed.
    """
    earlier = training_set(earlier)
    listeners = earlier.select("username").distinct()
    new = (later.select("username", "track_id").distinct().join(listeners, "username", "left_semi")
           .join(earlier, ["username", "track_id"], "left_anti"))
    named = recommend_tracks(earlier, candidates, k).select("username", "track_id", F.lit(1).alias("hit"))
    played = earlier.groupBy("track_id").agg(F.sum("ms_played").alias("ms"))
    places = with_global_index(candidates.select("track_id").join(played, "track_id", "left")
                               .select("track_id", (-F.coalesce("ms", F.lit(0))).alias("order")), "place", "order", "track_id")
    heard = (new.withColumn("new", F.lit(1)).unionByName(earlier.select("username", "track_id", F.lit(0).alias("new")))
             .join(places.select("track_id", "place"), "track_id"))
    played_before = F.sum(1 - F.col("new")).over(Window.partitionBy("username").orderBy("place"))
    popular = F.col("place") + 1 - played_before <= k
    return (heard.withColumn("popular", popular.cast("long")).where("new = 1")
            .join(named, ["username", "track_id"], "left")
            .groupBy("username").agg(F.count(F.lit(1)).alias("new_tracks"), F.count("hit").alias("hits"),
                                     F.sum("popular").alias("popular_hits")))


def genre_classifier_rows(artist_profiles: DataFrame, artist_genres: DataFrame) -> DataFrame:
    measures = [c for c in artist_profiles.columns if c != "artist_id"]
    prof = artist_profiles.select("artist_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in measures])
    return prof.join(artist_genres, "artist_id", "left")


def predict_genres(artist_profiles: DataFrame, artist_genres: DataFrame, top: int = 3) -> DataFrame:
    """Genres for artists without any, from a classifier over artists' audio profiles.

    Every (artist, genre) pair of artists with genres is a training example,
    so the model learns P(genre | profile); artists without genres get their
    ``top`` most probable genres.
    """
    measures = [c for c in artist_profiles.columns if c != "artist_id"]
    rows = training_set(genre_classifier_rows(artist_profiles, artist_genres))
    labelled = rows.where(F.col("genre").isNotNull())
    unlabelled = rows.where(F.col("genre").isNull()).drop("genre")
    model = genre_model(labelled, measures)
    labels = model.stages[0].labels
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(unlabelled)
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(x) for x in labels])
    pairs = F.arrays_zip(names.alias("genre"), F.slice(probs, 1, len(labels)).alias("p"))
    exploded = scored.select("artist_id", F.explode(pairs).alias("g")).select(
        "artist_id", F.col("g.genre").alias("genre"), F.col("g.p").alias("probability"))
    w = Window.partitionBy("artist_id").orderBy(F.desc("probability"), "genre")
    return exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "artist_id", "rank", "genre", "probability")


def genre_model(labelled: DataFrame, measures: list[str]):
    stages = [StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip"),
              VectorAssembler(inputCols=measures, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(maxIter=100, regParam=0.01, family="multinomial")]
    return Pipeline(stages=stages).fit(labelled)
