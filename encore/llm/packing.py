"""Packs documents into as few training sequences as possible, with a grouping genetic algorithm.

A document longer than a sequence is cut into full pieces and a rest; full
pieces fill a sequence each. The rests are dealt to groups of bounded size by
a hash. Each group is packed by several islands, tasks that evolve packings of
the same pieces from different seeds and pass their best packing on between
epochs. Every group leaves its emptiest sequences to a next level, where they
are packed with those of other groups, until one group is left, so the total
does not carry one half-empty sequence for each group.

A null or empty text has just the end id and is packed like any other. Every
row is packed by itself, also when its doc_id is null or repeated. Other columns
are ignored.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tokens import default_tokenizer, encoder, read_table
from encore.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces that one group packs together, on average.
GROUP_PIECES = 2000


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """The pieces of each document (doc_id, text): at most ``capacity`` ids, only long documents cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            # Taken from the Arrow column, as pandas would turn ids beside a null into floats.
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Packing:
    """A packing of numbered pieces: which pieces each bin holds and how full it is."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.fill: list[int] = []

    def copy(self) -> Packing:
        other = Packing(self.lengths, self.capacity)
        other.bins, other.fill = [b[:] for b in self.bins], self.fill[:]
        return other

    def best_fit(self, pieces: list[int]) -> None:
        """Add pieces, longest first, each to the fullest bin that has room, or else to a new one."""
        rooms: dict[int, list[int]] = {}
        open_rooms = 0  # bit r is set while some bin has exactly r places left
        for i, used in enumerate(self.fill):
            if used < self.capacity:
                rooms.setdefault(self.capacity - used, []).append(i)
                open_rooms |= 1 << (self.capacity - used)
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[piece]
            fitting = open_rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                i = rooms[room].pop()
                if not rooms[room]:
                    open_rooms ^= 1 << room
                self.bins[i].append(piece)
                self.fill[i] += size
            else:
                i = len(self.bins)
                self.bins.append([piece])
                self.fill.append(size)
            left = self.capacity - self.fill[i]
            if left:
                rooms.setdefault(left, []).append(i)
                open_rooms |= 1 << left

    def remove_bins(self, gone: set[int]) -> list[int]:
        """Drop bins and return the pieces they held."""
        displaced = [p for i in gone for p in self.bins[i]]
        keep = [i for i in range(len(self.bins)) if i not in gone]
        self.bins, self.fill = [self.bins[i] for i in keep], [self.fill[i] for i in keep]
        return displaced

    def score(self) -> tuple:
        """Fewer bins first, then space left in few bins instead of many."""
        return -len(self.bins), sum(f * f for f in self.fill)


def cross(one: Packing, other: Packing, rng: random.Random) -> Packing:
    """Inject well-filled bins of ``other`` whole into ``one`` and best-fit what they displace."""
    full = sorted(range(len(other.bins)), key=lambda i: (-other.fill[i], rng.random()))
    chosen = [i for i in full[:max(1, len(full) // 2)] if rng.random() < 0.5] or full[:1]
    taken = {p for i in chosen for p in other.bins[i]}
    child = one.copy()
    holding = {i for i, b in enumerate(child.bins) if not taken.isdisjoint(b)}
    emptiest = min(range(len(child.bins)), key=child.fill.__getitem__)
    displaced = [p for p in child.remove_bins(holding | {emptiest}) if p not in taken]
    child.bins += [other.bins[i][:] for i in chosen]
    child.fill += [other.fill[i] for i in chosen]
    child.best_fit(displaced)
    return child


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Packing], population: int = 4,
           generations: int = 30) -> Packing:
    """The best packing found from ``elites`` and random starts.

    Ends early at the least number of bins that the total length allows.
    """
    rng, everything = random.Random(seed), list(range(len(lengths)))
    least = -(-sum(lengths) // capacity)
    people = elites[:]
    while len(people) < population:
        new = Packing(lengths, capacity)
        if people:  # all but the first start from a random half, so that starts differ
            half = rng.sample(everything, len(everything) // 2)
            new.best_fit(half)
            rest = set(everything).difference(half)
            new.best_fit(list(rest))
        else:
            new.best_fit(everything)
        people.append(new)
        if len(new.bins) == least:
            return new
    for _ in range(generations):
        people.sort(key=Packing.score, reverse=True)
        if len(people[0].bins) == least:
            break
        one, other = rng.sample(people, 2)
        people[-1] = cross(one, other, rng)
    return max(people, key=Packing.score)


def _island(lengths: list[int], capacity: int, seed: int, elites: list[list[int]]) -> np.ndarray:
    """Each piece's bin after one epoch; bins are numbered from the emptiest to the fullest.

    Pieces that fill a bin alone take no part in the search.
    """
    sizes = np.asarray(lengths)
    parts = np.flatnonzero(sizes < capacity)
    own = np.empty(len(sizes), np.int32)
    count = 0
    if len(parts):
        part_sizes, packings = sizes[parts].tolist(), []
        for elite in elites:
            packing, held = Packing(part_sizes, capacity), {}
            for piece, i in enumerate(np.asarray(elite)[parts].tolist()):
                held.setdefault(i, []).append(piece)
            packing.bins = list(held.values())
            packing.fill = [sum(map(part_sizes.__getitem__, b)) for b in packing.bins]
            packings.append(packing)
        best = evolve(part_sizes, capacity, seed, packings)
        count = len(best.bins)
        for i, b in enumerate(sorted(range(count), key=best.fill.__getitem__)):
            own[parts[best.bins[b]]] = i
    whole = np.flatnonzero(sizes >= capacity)
    own[whole] = count + np.arange(len(whole))
    return own


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, level: int, islands: int, epochs: int) -> DataFrame:
    """Pack each of ``groups`` groups of (number, piece); ``bin`` numbers a group's sequences from the emptiest."""

    @F.pandas_udf("array<int>")
    def epoch(lengths: pd.Series, seed: pd.Series, own: pd.Series, guest: pd.Series) -> pd.Series:
        return pd.Series([_island(x, capacity, int(s), [e for e in (a, b) if e is not None])
                          for x, s, a, b in zip(lengths, seed, own, guest)])

    group = F.pmod(F.xxhash64("number", F.lit(level)), F.lit(groups)).alias("group")
    nothing = F.lit(None).cast("array<int>")
    state = (pieces.select(group, F.struct("number", "piece").alias("p"))
             .groupBy("group").agg(F.sort_array(F.collect_list("p")).alias("pieces"))  # bounded by the hash
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island"),
                     nothing.alias("own"), nothing.alias("guest")))
    ring = Window.partitionBy("group").orderBy("island")
    for number in range(epochs):
        seed = F.xxhash64("group", "island", F.lit(level), F.lit(number))
        state = (state.repartition("group", "island")
                 .withColumn("own", epoch("pieces.piece.length", seed, "own", "guest")))
        if number < epochs - 1:  # the best packing migrates to the next island
            last = F.last("own").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            state = state.withColumn("guest", F.coalesce(F.lag("own").over(ring), last))
    best = state.groupBy("group").agg(
        F.min_by(F.arrays_zip("pieces", "own"), F.struct(F.array_max("own"), "island")).alias("best"))
    return (best.select("group", F.explode("best").alias("x"))
            .select("x.pieces.*", F.col("x.own").alias("bin"),
                    (F.lit(level << 56) + F.shiftleft("group", 20) + F.col("x.own")).alias("sequence_id")))


def pack(pieces: DataFrame, capacity: int = 2048, islands: int = 2, epochs: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``."""
    # Whole pieces pass through the groups under a number of their own: their doc_id may be null or repeated.
    left = pieces.select(F.monotonically_increasing_id().alias("number"), F.struct(*pieces.columns).alias("piece"))
    packed, level = None, 0
    groups = -(-left.count() // GROUP_PIECES)
    while groups > 0:
        now = _pack_groups(left, capacity, groups, level, islands, epochs)
        if groups > 1:  # the two emptiest sequences of each group go to the next level
            now = materialize(now)
            left, now = now.where("bin < 2").select("number", "piece"), now.where("bin >= 2")
            groups = max(1, min(-(-left.count() // GROUP_PIECES), groups // 2))
            level += 1
        else:
            groups = 0
        packed = now if packed is None else packed.unionByName(now)
    if packed is None:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    place = Window.partitionBy("sequence_id").orderBy("piece.doc_id", "piece.piece", "number")
    offset = F.sum("piece.length").over(place) - F.col("piece.length")
    return packed.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Cut and pack whole documents; one row for each piece with its sequence and offset."""
    return pack(materialize(cut_documents(docs, tokenizer_file)))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), default_tokenizer())
