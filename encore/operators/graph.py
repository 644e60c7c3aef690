"""The artist co-credit graph: components, random-walk rank and genre propagation.

Vertices are artists credited on current track records; two artists are
linked when a record credits both. Iterations are DataFrame joins and
aggregations whose state is cut from its lineage every round (written to the
shared checkpoint folder), so a lost executor recomputes one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.components import connected_components
from encore.session import materialize


_cut = materialize


def credit_lists(track_current: DataFrame) -> DataFrame:
    """Distinct non-null artist ids of each current track record, sorted."""
    ids = F.array_sort(F.array_distinct(F.filter(F.col("artists.id"), lambda x: x.isNotNull())))
    return track_current.select(F.col("id").alias("track_id"), ids.alias("artists"))


def artist_vertices(lists: DataFrame) -> DataFrame:
    return lists.select(F.explode("artists").alias("artist_id")).distinct()


def star_edges(lists: DataFrame) -> DataFrame:
    """Each credited artist linked to the record's smallest artist id, both directions.

    A star per record connects exactly the artists a clique would, with one
    edge per credit instead of one per pair.
    """
    hub = F.col("artists")[0]
    e = (lists.where(F.size("artists") > 1)
         .select(hub.alias("src"), F.explode(F.slice("artists", 2, 1 << 30)).alias("dst")))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def pair_edges(lists: DataFrame) -> DataFrame:
    """Every linked pair as one undirected edge, listed in both directions.

    Pairs come from within one record's credit list, so their number per
    record is bounded by the square of that list's length.
    """
    pairs = F.flatten(F.transform(
        "artists", lambda x: F.transform(F.filter("artists", lambda y: y > x),
                                         lambda y: F.struct(x.alias("src"), y.alias("dst")))))
    e = lists.where(F.size("artists") > 1).select(F.explode(pairs).alias("p")).select("p.src", "p.dst")
    e = e.distinct()
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def artist_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each artist with the smallest artist id of its community and the community's size."""
    linked = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = (vertices.join(linked, F.col("artist_id") == F.col("vertex"), "left")
              .select("artist_id", F.coalesce("component", "artist_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("artist_id", "component_id", "component_size")


def random_walk_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                     rel_error: float = 1e-6, block: int = 10) -> DataFrame:
    """Damped random-walk (PageRank) score of each vertex on an undirected graph.

    score(v) = (1 - d)/N + d * (sum of score(u)/deg(u) over neighbours u + S/N),
    where S is the score held by the n0 vertices without edges; scores sum to 1.

    Isolated vertices receive nothing from neighbours, so they all hold the
    same score s0 = (1 - d)/N / (1 - d * n0 / N) and S = n0 * s0 is known in
    closed form. A round then reads the previous scores once (one join, one
    aggregation), and ``block`` rounds run per checkpoint. The update contracts
    the L1 error by d per round, so after a block that moved the scores by
    delta the remaining error is at most delta * d^b / (1 - d^b). Iteration
    stops when that bound is below ``rel_error`` times the smallest possible
    score (1 - d)/N, which bounds every score's relative error.

    The joins of the rounds are sort-merge joins: a broadcast would bring all
    scores to the driver in every round.
    """
    edges = _cut(edges)
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    v = _cut(vertices.select(F.col("artist_id").alias("v")).join(
        deg.withColumnRenamed("src", "v"), "v", "left")
        .select("v", F.coalesce("deg", F.lit(0)).alias("deg")))
    counts = v.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("deg") == 0, 1)).alias("n0")).first()
    n, n0 = counts["n"], counts["n0"]
    if n == 0:
        return vertices.select("artist_id", F.lit(0.0).alias("score"))
    s0 = (1 - damping) / n / (1 - damping * n0 / n)
    base = (1 - damping) / n + damping * n0 * s0 / n
    linked = v.where(F.col("deg") > 0)
    shrink = damping ** block
    tol = rel_error * (1 - damping) / n * (1 - shrink) / shrink
    scores = _cut(linked.select("v", "deg", F.lit(1.0 / n).alias("score")))
    while True:
        cur = scores
        for _ in range(block):
            contrib = (edges.join(cur.hint("merge"), edges["src"] == cur["v"])
                       .groupBy(edges["dst"].alias("v"))
                       .agg(F.sum(F.col("score") / F.col("deg")).alias("c")))
            cur = linked.join(contrib.hint("merge"), "v", "left").select(
                "v", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
        cur = _cut(cur)
        delta = (cur.alias("n").join(scores.alias("o").hint("merge"), "v")
                 .agg(F.sum(F.abs(F.col("n.score") - F.col("o.score")))).first()[0]) or 0.0
        scores = cur
        if delta <= tol:
            break
    isolated = v.where(F.col("deg") == 0).select("v", F.lit(s0).alias("score"))
    return scores.select("v", "score").unionByName(isolated).select(
        F.col("v").alias("artist_id"), "score")


def propagate_genres(genres: DataFrame, edges: DataFrame, keep: float = 0.5) -> DataFrame:
    """Infer genres for artists without any from their co-credited collaborators.

    ``genres`` holds (artist_id, genre) of artists with known genres; ``edges``
    holds weighted links (src, dst, weight). Each round, every unlabelled
    artist scores each genre by the link weight of labelled neighbours
    carrying it, normalised by the neighbours' total weight, and takes the
    genres scoring at least ``keep`` times its best. Newly labelled artists
    spread their genres in the next round, until a round adds no artist. Returns (artist_id, genre, score,
    round) for inferred genres only.
    """
    known = _cut(genres.select("artist_id", "genre", F.lit(1.0).alias("score"),
                               F.lit(0).alias("round")).distinct())
    inferred = None
    for r in count(1):
        labelled = known.select(F.col("artist_id").alias("dst")).distinct()
        votes = (edges.join(known.select(F.col("artist_id").alias("src"), "genre"), "src")
                 .join(labelled, "dst", "left_anti")
                 .groupBy(F.col("dst").alias("artist_id"), "genre")
                 .agg(F.sum("weight").alias("w")))
        per = Window.partitionBy("artist_id")
        new = (votes.withColumn("best", F.max("w").over(per))
               .where(F.col("w") >= F.lit(keep) * F.col("best"))
               .select("artist_id", "genre", (F.col("w") / F.col("best")).alias("score"),
                       F.lit(r).alias("round")))
        new = _cut(new)
        if new.limit(1).count() == 0:
            break
        inferred = new if inferred is None else inferred.unionByName(new)
        known = _cut(known.unionByName(new))
    if inferred is None:
        return genres.sparkSession.createDataFrame(
            [], "artist_id string, genre string, score double, round int")
    return inferred
