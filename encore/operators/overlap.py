"""Exact rankings of what is heard together and of who listens alike.

Co-occurrence counts pairs within each listener-day. A day's items are kept in
lists of limited length, so a day with very many items is spread over tasks,
and pairs are summed before they are shuffled.

Listener similarity compares all listeners, block by block: a task counts the
shared artists of two blocks in one matrix and passes on only each listener's
closest others. So what is shuffled and held stays small, however many pairs
share a hit artist.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.indexing import with_global_index
from encore.session import materialize

#: Items of one basket that are kept in one list, on average.
LIST_ITEMS = 1000

#: Listeners in one block at most, and blocks at least. Two blocks' shared artists take 64 MB.
BLOCK_LISTENERS, LEAST_BLOCKS = 4096, 8


def top_together(incidence: DataFrame, item: str, basket: str, k: int = 10,
                 list_items: int = LIST_ITEMS) -> DataFrame:
    """Per item, the k other items that share the most baskets with it.

    ``incidence`` holds (item, basket) rows; repeats and nulls are ignored.
    Ties go to the smaller item in binary order. Returns
    (item, rank, other_<item>, together).
    """
    rows = incidence.select(F.col(item).alias("item"), F.col(basket).alias("basket")).dropna().distinct()
    lists = rows.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / list_items).alias("lists"))
    lists = (rows.join(lists, "basket").groupBy("basket", F.pmod(F.xxhash64("item"), "lists").alias("list"))
             .agg(F.collect_list("item").alias("items")))
    pairs = rows.join(lists, "basket").select(
        "item", F.explode(F.filter("items", lambda other: other > F.col("item"))).alias("other"))
    counts = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("together"))
    both = counts.select("together", F.inline(F.array(
        F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))))
    best = Window.partitionBy("item").orderBy(F.desc("together"), "other")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("other").alias(f"other_{item}"), "together"))


def _shared_artists(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many artists each of ``ones`` shares with each of ``others``; no set names an artist twice."""
    artists, places = np.unique(np.concatenate([*ones, *others]), return_inverse=True)
    places = np.split(places, np.cumsum([len(x) for x in [*ones, *others]])[:-1])
    rows, columns = (np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (ones, others))
    own, theirs = np.concatenate(places[:len(ones)]), np.concatenate(places[len(ones):])
    n_own, n_theirs = (np.bincount(x, minlength=len(artists)) for x in (own, theirs))
    shared = np.zeros((len(ones), len(others)), np.float32)
    # Artists of many listeners on both sides are multiplied, for the others the lists of their listeners are counted.
    common = n_own * n_theirs * 30 > shared.size
    for part in np.array_split(np.flatnonzero(common), common.sum() // 256 + 1):
        left, right = (np.zeros((len(x), len(part)), np.float32) for x in (ones, others))
        for matrix, at, which in ((left, rows, own), (right, columns, theirs)):
            found = np.isin(which, part)
            matrix[at[found], np.searchsorted(part, which[found])] = 1
        shared += left @ right.T
    lists = np.split(columns[np.argsort(theirs, kind="stable")], np.cumsum(n_theirs)[:-1])
    for row, place in zip(shared, places):
        found = [lists[x] for x in place[~common[place]]]
        if found:
            row += np.bincount(np.concatenate(found), minlength=len(others))
    return shared


def _closest(shared: np.ndarray, ones: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """(id, other_id, shared, similarity): the ``k`` most similar ``others`` of each of ``ones``; ties to the smaller id."""
    found = []
    sizes, theirs = (x["artists"].map(len).to_numpy() for x in (ones, others))
    for size, row in zip(sizes, shared):
        similarity = row / (size + theirs - row.astype(float))
        least = np.partition(similarity, -k)[-k] if len(row) > k else 0.0
        near = np.flatnonzero((similarity >= least) & (row > 0))
        found.append(near[np.argsort(-similarity[near], kind="stable")][:k])
    row, column = np.repeat(np.arange(len(ones)), [len(x) for x in found]), np.concatenate(found)
    count = shared[row, column].astype(np.int64)
    return pd.DataFrame({"id": ones["id"].to_numpy()[row], "other_id": others["id"].to_numpy()[column], "shared": count,
                         "similarity": count / (sizes[row] + theirs[column] - count)})


def listener_similarity(local: DataFrame, track_artists: DataFrame, k: int = 10) -> DataFrame:
    """Per listener, the k listeners with the most similar artist sets (Jaccard index)."""
    heard = materialize(local.select("username", "track_id").dropna().distinct().join(track_artists, "track_id")
                        .select("username", "artist_id").dropna().distinct())
    artists = with_global_index(heard.select("artist_id").distinct(), "artist")
    sets = (heard.join(artists, "artist_id").groupBy("username")
            .agg(F.collect_list(F.col("artist").cast("int")).alias("artists")))
    # Numbered by name, so that ties go to the smaller number.
    listeners = materialize(with_global_index(sets, "id", "username"))
    blocks = max(LEAST_BLOCKS, -(-listeners.count() // BLOCK_LISTENERS))
    block, other = F.pmod("id", F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = (listeners.select("id", "artists", block.alias("block"), other)
             .select("id", "artists", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .repartition(blocks * (blocks + 1) // 2, "low", "high"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("id")
        low, high = (pair[pair["block"] == pair[side]] for side in ("low", "high"))
        if low.empty or high.empty:
            return pd.DataFrame({"id": [], "other_id": [], "shared": [], "similarity": []})
        shared = _shared_artists(list(low["artists"]), list(high["artists"]))
        if pair["low"].iloc[0] == pair["high"].iloc[0]:
            np.fill_diagonal(shared, 0)
            return _closest(shared, low, high, k)
        return pd.concat([_closest(shared, low, high, k), _closest(shared.T, high, low, k)])

    near = dealt.groupBy("low", "high").applyInPandas(compare, "id long, other_id long, shared long, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = listeners.select("id", "username")
    return (ranked.join(names, "id").join(names.select(F.col("id").alias("other_id"), F.col("username").alias("other")), "other_id")
            .select("username", "rank", "other", "similarity", "shared"))


def _listener_days(local: DataFrame) -> DataFrame:
    """(track_id, listener_day): the tracks each listener played on each local day."""
    return local.select("track_id", F.concat_ws("\u0001", "username", F.col("stream_date").cast("string"))
                        .alias("listener_day"))


def artist_cooccurrence(local: DataFrame, credits: DataFrame, k: int = 10) -> DataFrame:
    """Per artist, the k artists most often heard by the same listener on the same local day.

    An artist is heard on a listener-day when one of its credited tracks was
    played; listener-days are counted once per pair of artists.
    """
    heard = _listener_days(local).distinct().join(credits, "track_id").select("artist_id", "listener_day")
    return top_together(heard, "artist_id", "listener_day", k)


def track_cooccurrence(local: DataFrame, k: int = 10) -> DataFrame:
    """Per track, the k tracks most often played by the same listener on the same local day."""
    return top_together(_listener_days(local), "track_id", "listener_day", k)
