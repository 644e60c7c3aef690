"""Exact top-k search by inner product over all vectors, with MaxScore.

Vectors are quantized to integers, so scores are exact and ties well defined.
Each dimension is a query term, and a shard of vectors is its posting list.
The largest score that a term can add within a shard bounds it. The terms are
split by their bounds: the longest tail of lesser terms that together stay below
the query's k-th best score so far is non-essential. The essential terms are
summed for every vector, and the others are probed only in vectors that their
bounds can still lift to that score.
Every task searches its own shards; the shards' best are merged per query.

Queries are written to the shared folder in blocks and mapped into memory, so
neither side of the search is shuffled or broadcast.

Vectors that are null, or hold null or non-finite components, take no part. Of
vectors that differ in length, the shorter counts as padded with zeros. Rows
that repeat a vec_id are separate candidates, but never for a query of that
id, and such a query is answered once, for its greatest vector. Other columns
are ignored. Scores have to fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.arrays import map_array, save_array
from encore.llm.tokens import read_table
from encore.session import materialize, scratch_dir

#: Vectors whose scores are computed together.
SHARD_VECTORS = 4096

#: Sums of products up to this size are exact in double precision.
EXACT = float(1 << 53)


def quantized(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null where the vector has a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, padded with zeros to the longest."""
    width = max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), np.float64).reshape(len(vectors), width)
    return np.array([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors])


def search_shard(query: np.ndarray, shard: np.ndarray, highest: np.ndarray, lowest: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``shard`` that score at least ``least`` for the query, with their scores.

    ``highest`` and ``lowest`` are the extreme components of each dimension.
    """
    bounds = np.maximum(query * highest, query * lowest)
    order = np.argsort(-np.maximum(np.abs(query * highest), np.abs(query * lowest)), kind="stable")
    beyond = np.r_[np.cumsum(bounds[order][::-1])[::-1], 0.0]  # what terms from each place on can add at most
    tails = np.flatnonzero(beyond < least)
    essential = int(tails[0]) if len(tails) else len(order)
    scores = shard[:, order[:essential]] @ query[order[:essential]]
    rows = np.flatnonzero(scores + beyond[essential] >= least)
    scores = scores[rows]
    while essential < len(order) and len(rows):
        terms = order[essential:essential + 16]
        essential += len(terms)
        scores = scores + shard[np.ix_(rows, terms)] @ query[terms]
        able = scores + beyond[essential] >= least
        rows, scores = rows[able], scores[able]
    return rows, scores


def top_k(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The k best ``vectors`` for each of ``queries``; both hold vec_id and v, an array of longs."""
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [save_array(folder, "query-ids", batch["vec_id"].to_numpy(np.int64))],
                                "values": [save_array(folder, "queries", matrix(batch["v"]))]})

    distinct = queries.groupBy("vec_id").agg(F.max("v").alias("v"))
    blocks = [(r["ids"], r["values"]) for r in
              materialize(distinct.mapInPandas(store, "ids string, values string")).collect()]  # a row for each block

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, np.ndarray] = {}  # per block: the k-th best score of each query in this task
        for batch in batches:
            for at in range(0, len(batch), SHARD_VECTORS):
                part = batch.iloc[at:at + SHARD_VECTORS]
                ids, shard = part["vec_id"].to_numpy(np.int64), matrix(part["v"])
                for number, (id_path, path) in enumerate(blocks):
                    found = _search_block(map_array(id_path), map_array(path), ids, shard, best, number, k)
                    if len(found):
                        yield found

    scored = vectors.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
                  best: dict[int, np.ndarray], number: int, k: int) -> pd.DataFrame:
    width = max(queries.shape[1], shard.shape[1])
    queries, shard = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (queries, shard))
    if width and np.abs(queries).max() * np.abs(shard).max() * width >= EXACT:
        queries, shard = (np.array([[int(x) for x in row] for row in m], object) for m in (queries, shard))
    highest, lowest = shard.max(axis=0), shard.min(axis=0)
    least = best.setdefault(number, np.full(len(query_ids), -np.inf))
    out = []
    for i, query_id in enumerate(query_ids):
        rows, scores = search_shard(queries[i], shard, highest, lowest, least[i])
        other = ids[rows] != query_id
        rows, scores = rows[other], scores[other]
        top = np.lexsort((ids[rows], -scores))[:k]
        if len(top) == k:
            least[i] = max(least[i], scores[top[-1]])
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[top]], "score": scores[top].astype(np.int64)}))
    return pd.concat(out, ignore_index=True)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    vectors = (read_table(spark, source_dir, "embeddings").select("vec_id", quantized("embedding", 1024).alias("v"))
               .where("v is not null"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), scratch_dir(spark, "top-k"))
