"""Groups near-duplicate documents through an inverted index of MinHash coordinates.

A document is the set of its runs of consecutive words (shingles). Two
documents are linked when their sets' Jaccard similarity reaches a threshold,
and linked documents form groups through any chain of links.

1. Documents with equal sets are one class, so copies cost nothing further.
2. A class gets a signature of minima, 32 unless the threshold is very low. How
   many of them have to agree follows from the threshold: at most one in 50,000
   pairs that lie exactly at it is missed (``search_plan``). Classes are posted
   under the coordinates and values of couples of neighbouring coordinates, as
   texts that only share a common line rarely agree in a whole couple. At
   70 percent and below they are posted under single coordinates.
3. Each posting list is merged: agreements are counted over whole signatures,
   and members with enough of them are joined into a candidate cluster. A member
   that has joined is skipped from then on, so a list of n copies leaves n - 1
   rows, never all pairs.
4. Clusters, not pairs, fetch their texts, and links are confirmed on the full
   sets. A large cluster is dealt into blocks, and each pair of blocks meets in
   a task of its own.

A null or empty text, or one of white space only, has an empty set and is
linked with nothing. A text with fewer words than a shingle is one shingle.
Repeated rows of one doc_id count as one document, and a row without a doc_id
belongs to no group; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.hashing import mix, shingles
from encore.llm.tokens import read_table
from encore.operators.components import connected_components
from encore.session import materialize

#: Share of the pairs exactly at the threshold that the search may miss.
MISSED = 1 / 50_000

#: Members of a posting list or cluster that are compared within one task.
BLOCK = 2000


class Plan(NamedTuple):
    """Minima in a signature, how many have to agree, and how many runs of ``width`` minima a class is posted under."""
    coordinates: int
    agreeing: int
    width: int
    posted: int


def search_plan(percent: int) -> Plan:
    """The strictest plan that misses at most ``MISSED`` of the pairs with exactly ``percent`` similarity."""
    if percent <= 0:
        raise ValueError("percent has to be positive")
    alike, coordinates, width = min(percent / 100, 1.0), 32, 2
    while True:
        runs = coordinates // width
        no_run = (1 - alike ** width) ** runs
        fewer, agreeing = 0.0, 0  # fewer: chance that less than ``agreeing`` minima agree
        for k in range(coordinates):
            fewer += comb(coordinates, k) * alike ** k * (1 - alike) ** (coordinates - k)
            if fewer > MISSED:
                break
            # With more than (width - 1) * runs agreements, some run agrees as a whole.
            if fewer + (no_run if k + 1 <= (width - 1) * runs else 0) <= MISSED:
                agreeing = k + 1
        if agreeing:
            sure = max(1, agreeing - (width - 1) * runs)  # whole runs that agree
            return Plan(coordinates, agreeing, width, runs - sure + 1)
        coordinates, width = (coordinates, 1) if width == 2 else (2 * coordinates, 1)


def signature(items: np.ndarray, coordinates: int) -> np.ndarray:
    """The least salted hash of a set under each of as many salts."""
    salts = mix(np.arange(1, coordinates + 1, dtype=np.uint64))
    least = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):
        part = items[at:at + 4096, None] ^ salts
        part *= np.uint64(0x9E3779B97F4A7C15)
        part ^= part >> np.uint64(32)
        part *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _sketches(size: int, coordinates: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                items = shingles(text, size)
                key = np.array([items.sum(), np.bitwise_xor.reduce(mix(items))] if len(items) else [0, 0], np.uint64)
                rows.append((doc_id, len(items), key.tobytes(), signature(items, coordinates).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signature"])
    return sketch


def _postings(plan: Plan):
    """Each class under its first coordinates, with one byte of every coordinate to count agreements."""
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch["signature"]), np.uint64).reshape(-1, plan.coordinates)
            short = (marks >> np.uint64(24)).astype(np.uint8)
            run, end = np.arange(plan.posted, dtype=np.uint64), plan.width * plan.posted
            values = mix(marks[:, 0:end:plan.width])
            if plan.width == 2:
                values += marks[:, 1:end:2]
            yield pd.DataFrame({
                "posting": mix(values + run * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64).ravel(),
                "id": np.repeat(batch["id"].to_numpy(), plan.posted),
                "short": [s.tobytes() for s in short for _ in range(plan.posted)]})
    return post


def _merge_lists(agreeing: int):
    """Candidate links (a, b) within each posting list; rows arrive sorted by posting.

    A list that is longer than a block when its batch ends is joined whole from
    there on, without counting: clusters may be too wide, as links are confirmed
    later, but never too narrow.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, whole = None, False  # whole: the held row stands for a list that is joined whole
        for batch in batches:
            if whole:
                more = (batch["posting"] == held["posting"].iloc[0]).to_numpy()
                yield pd.DataFrame({"a": batch["id"].to_numpy()[more], "b": np.full(more.sum(), held["id"].iloc[0])})
                batch = batch[~more]
                if batch.empty:
                    continue
                held, whole = None, False
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            posting, ids = rows["posting"].to_numpy(), rows["id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, posting[1:] != posting[:-1]])
            last = starts[-1]  # the last list may go on in the next batch
            if len(rows) - last > BLOCK:
                yield pd.DataFrame({"a": ids[last + 1:], "b": ids[last]})
                held, whole = rows.iloc[last:last + 1], True
            else:
                held = rows.iloc[last:]
            if last:
                yield _agreeing(ids[:last], rows["short"].iloc[:last], starts[:-1], last, agreeing)
        if held is not None and len(held) > 1:
            yield _agreeing(held["id"].to_numpy(), held["short"], np.array([0]), len(held), agreeing)
    return merge


def _agreeing(ids: np.ndarray, short: pd.Series, starts: np.ndarray, end: int, agreeing: int) -> pd.DataFrame:
    sizes = np.diff(np.r_[starts, end])
    links = []
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        marks = np.frombuffer(b"".join(short.iloc[start:start + size]), np.uint8).reshape(size, -1)
        links += spanning_links(size, lambda i, rest, m=marks: (m[rest] == m[i]).sum(axis=1) >= agreeing, start)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def spanning_links(n: int, linked, offset: int = 0) -> list[tuple[int, int]]:
    """Links that join members 0..n-1 as all their links would, at most n - 1 of them.

    ``linked(i, rest)`` tells which members of the array ``rest`` are linked
    with i. A member that is reached is not compared as a target again.
    """
    links, rest, reached = [], np.arange(n), []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest = rest[0], rest[1:]
        if len(rest):
            hit = linked(i, rest)
            found = rest[hit].tolist()
            links += [(offset + int(i), offset + j) for j in found]
            reached += found
            rest = rest[~hit]
    return links


def _confirm(size: int, percent: int):
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sets = [shingles(text, size) for text in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        _, items = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        mark = np.zeros(items.max() + 1, np.int64)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            own = items[starts[i]:starts[i] + sizes[i]]
            mark[own] = 1
            if len(rest) * 4 > len(ids):
                shared = np.add.reduceat(mark[items], starts)[rest]
            else:
                shared = np.array([mark[items[starts[j]:starts[j] + sizes[j]]].sum() for j in rest])
            mark[own] = 0
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        pairs = np.array(spanning_links(len(ids), linked), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return confirm


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by shingles of ``size`` words at ``percent`` Jaccard similarity.

    Returns (doc_id, n_shingles, component_id): component_id is the smallest
    doc_id that a document reaches over links, itself included.
    """
    plan = search_plan(percent)
    # doc_id passes as text, since pandas would turn whole numbers beside a null into floats.
    sketches = materialize(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _sketches(size, plan.coordinates), "doc_id string, n_shingles long, set_key binary, signature binary")
        .withColumn("doc_id", F.col("doc_id").cast("long")))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id"))
    first = filled.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    postings = (first.select(F.col("doc_id").alias("id"), "signature").distinct()
                .mapInPandas(_postings(plan), "posting long, id long, short binary"))
    candidates = (postings.repartition("posting").sortWithinPartitions("posting")
                  .mapInPandas(_merge_lists(plan.agreeing), "a long, b long"))
    clusters = materialize(connected_components(candidates))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    meetings = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high"))))
    texts = (docs.select(F.col("doc_id").alias("id"), "text").join(clusters.withColumnRenamed("vertex", "id"), "id")
             .join(blocks, "component").withColumn("block", block)
             .select("component", "id", "text", meetings.alias("meeting")))
    links = texts.groupBy("component", "meeting").applyInPandas(_confirm(size, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("vertex", "id")
    members = (sketches.select("doc_id", "n_shingles", "set_key")
               .join(classes, ["set_key", "n_shingles"], "left").join(groups, "id", "left"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return members.select("doc_id", "n_shingles", group.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest doc_id stays."""
    groups = near_duplicate_groups(docs, size, percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, 85 percent similarity."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
