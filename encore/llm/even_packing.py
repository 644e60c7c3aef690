"""Packs documents into full training sequences by multiway number partitioning.

Whole sequences are cut off long documents first. What is left of them, and the
shorter documents, are dealt to groups of bounded size by a hash. The Karmarkar-Karp
method divides each group into windows of nearly equal length: every piece starts as
a division of its own, and the two most uneven divisions are merged again and again,
the longest windows of one with the shortest of the other. If a window
exceeds the capacity, the number of windows rises and the group is divided anew.

As equal windows leave about the same few places free, the shortest windows are then
taken apart to fill the others to the last place. The rest, less than a sequence for
each group, goes on to a next level of fewer groups. The last group's rest is cut to
powers of two, which need no padding either.

A null or empty text has just the end id and is packed like any other. Every row is
packed by itself, also when its doc_id is null or repeated. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import default_tokenizer, encoder, read_table
from encore.session import materialize

#: Pieces that one group packs together, on average.
GROUP_PIECES = 1000

#: A piece; ``ids`` holds the ids of those that still need a place.
PIECES = "group long, doc_id string, start long, length long, doc_tokens long, ids binary, ids_crc32 long"
PLACED = "doc_id string, start long, length long, doc_tokens long, ids binary, ids_crc32 long, sequence_id long, offset long"


def divide(lengths: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's window and each window's length, by largest differencing."""
    # A division lists its windows from the longest to the shortest, without the empty ones: lengths and members.
    divisions = [(-n, i, np.array([n]), [[i]]) for i, n in enumerate(lengths)]
    heapq.heapify(divisions)
    number = len(lengths)
    while len(divisions) > 1:
        (_, _, long, members), (_, _, other, guests) = heapq.heappop(divisions), heapq.heappop(divisions)
        alone = windows - len(other)  # so many windows of the first meet an empty one of the second
        fill = np.zeros(min(windows, len(long) + len(other)), np.int64)
        fill[:len(long)] = long
        fill[-len(other):] += other[::-1]
        held = members + [[] for _ in range(len(fill) - len(long))]
        for i, guest in zip(range(min(alone, len(long)), len(fill)), reversed(guests)):
            held[i] = held[i] + guest
        order = np.argsort(-fill, kind="stable")
        fill = fill[order]
        uneven = fill[0] - (fill[-1] if len(fill) == windows else 0)
        heapq.heappush(divisions, (-int(uneven), number, fill, [held[i] for i in order]))
        number += 1
    own, fill = np.zeros(len(lengths), np.int64), np.zeros(windows, np.int64)
    for _, _, found, members in divisions:
        fill[:len(found)] = found
        for window, pieces in enumerate(members):
            own[pieces] = window
    return own, fill


def even_windows(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearly equal windows of whole pieces, as few as this method finds without passing the capacity."""
    total = sum(lengths)
    windows = max(1, -(-total // capacity))
    while True:
        own, fill = divide(lengths, windows)
        if fill[0] <= capacity:
            return own, fill
        # As many more as let the longest window fit, if it stays as far above the mean.
        room = max(capacity - (fill[0] - total / windows), capacity / 2)
        windows = max(windows + 1, int(total / room))


def place(lengths: list[int], capacity: int, last: bool) -> list[tuple[int, int, int, int, int]]:
    """(piece, start in it, length, window, offset) of all parts; window -1 holds what is left for the next level."""
    own, fill = even_windows(lengths, capacity)
    full = sum(lengths) // capacity
    parts, spare = [], []
    used = np.zeros(full, np.int64)
    for piece in np.argsort(own, kind="stable").tolist():
        window = own[piece]
        if window < full:
            parts.append((piece, 0, lengths[piece], int(window), int(used[window])))
            used[window] += lengths[piece]
        else:
            spare.append([piece, 0, lengths[piece]])
    spare.sort(key=lambda s: s[2])

    def take(room: int, window: int, offset: int) -> None:
        while room and spare:
            piece, start, length = spare[-1]
            n = min(room, length)
            parts.append((piece, start, n, window, offset))
            spare[-1] = [piece, start + n, length - n]
            if n == length:
                spare.pop()
            room, offset = room - n, offset + n

    for window in range(full):
        take(int(capacity - used[window]), window, int(used[window]))
    rest = sum(s[2] for s in spare)
    if last:
        for bit in reversed(range(rest.bit_length())):
            if rest >> bit & 1:
                take(1 << bit, full, 0)
                full += 1
    else:
        take(rest, -1, 0)
    return parts


def _encode(tokenizer_file: str, end_id: int, capacity: int, groups: int):
    """Cut the full sequences off each document and deal out the rest with its ids."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        small = np.min_scalar_type(max(end_id, words.tokenizer.get_vocab_size() - 1))
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, group in zip(batch["doc_id"], batch["text"], batch["group"]):
                ids = words.encode(text) + end
                total = len(ids) // 4
                for at in range(0, total, capacity):
                    part = ids[4 * at:4 * (at + capacity)]
                    n = len(part) // 4
                    open_ids = np.frombuffer(part, "<u4").astype(small).tobytes() if n < capacity else None
                    rows.append((group % groups, doc_id, at, n, total, open_ids, zlib.crc32(part)))
                    held += n
                if held > 4_000_000:
                    yield pd.DataFrame(rows, columns=COLUMNS)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=COLUMNS)
    return encode


COLUMNS = [field.split()[0] for field in PIECES.split(", ")]


def _pack_group(capacity: int, level: int, last: bool):
    """Give every piece of a group its sequence and offset; those left for the next level get none."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = (level << 58) + (int(rows["group"].iloc[0]) << 24)
        whole = rows["ids"].isna()
        done = rows[whole].assign(sequence_id=first + np.arange(whole.sum()), offset=0)
        open_rows = rows[~whole].sort_values(["length", "ids_crc32", "start"], ascending=False)
        lengths = open_rows["length"].tolist()
        if not lengths:
            return done[PLACED_COLUMNS]
        ids, starts = open_rows["ids"].tolist(), open_rows["start"].tolist()
        doc_ids, totals, size = open_rows["doc_id"].tolist(), open_rows["doc_tokens"].tolist(), len(ids[0]) // lengths[0]
        first += int(whole.sum())
        parts = []
        for piece, start, n, window, offset in place(lengths, capacity, last):
            own = ids[piece][size * start:size * (start + n)]
            crc = zlib.crc32(np.frombuffer(own, f"<u{size}").astype("<u4").tobytes())
            left = window < 0
            parts.append((doc_ids[piece], starts[piece] + start, n, totals[piece], own if left else None, crc,
                          -1 if left else first + window, offset))
        parts = pd.DataFrame(parts, columns=PLACED_COLUMNS)
        return pd.concat([done[PLACED_COLUMNS], parts]) if len(done) else parts
    return pack


PLACED_COLUMNS = [field.split()[0] for field in PLACED.split(", ")]


def pack_evenly(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text); a row for each piece with its sequence and its offset there."""
    groups, level, packed = max(1, -(-docs.count() // GROUP_PIECES)), 0, None
    left = docs.select(F.col("doc_id").cast("string"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))
    pieces = left.mapInPandas(_encode(tokenizer_file, end_id, capacity, groups), PIECES)
    while True:
        placed = pieces.groupBy("group").applyInPandas(_pack_group(capacity, level, groups == 1), PLACED)
        placed = materialize(placed)
        now = placed.where("sequence_id >= 0").drop("ids")
        packed = now if packed is None else packed.unionByName(now)
        if groups == 1:
            return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
        rest = placed.where("sequence_id < 0")
        groups = max(1, min(-(-rest.count() // GROUP_PIECES), groups // 2))
        group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(level)), F.lit(groups))
        pieces, level = rest.select(group.alias("group"), *COLUMNS[1:]), level + 1


def evenly_packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into full sequences of 2,048 tokens."""
    return pack_evenly(read_table(spark, source_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
