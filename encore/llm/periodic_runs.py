"""Finds stretches of text that repeat a few words over and over.

A run is a stretch of consecutive words with a smallest period q, at least four
periods and six words long, that neither neighbouring word extends. Words are
runs of characters other than ASCII white space, compared exactly.

A run with period q covers at least three places of the grid 0, q, 2q, ... with
equal words, so all grids together give about n log n places to look at, and few
of them pass that first comparison. From each, the text is compared with itself
q words on, forwards and backwards, as far as it agrees (``Extensions``).

Null and empty texts have no runs. Every row is judged by itself, also when its
doc_id is null or repeated. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.hashing import HASHES, mix

#: Words of texts that are searched together, and grid places looked at in one step.
BATCH_WORDS = 300_000
GRID_PLACES = 1_000_000

#: Any two residues modulo CYCLE reach members of COVER after the same number of steps.
CYCLE, COVER = 7, np.array([1, 2, 4])
_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
_STEPS = np.array([[next(s for s in range(CYCLE) if _SLOT[(i + s) % CYCLE] >= 0 and _SLOT[(j + s) % CYCLE] >= 0)
                    for j in range(CYCLE)] for i in range(CYCLE)])


class Extensions:
    """How far a text agrees with itself from two places on.

    Only the suffixes at places in a difference cover are sorted: three of seven.
    Two places are compared word by word until both reach the cover, after six
    words at most. From there the least common prefix between neighbours in the
    sorted order, looked up in a table of minima, gives the rest in whole blocks
    of seven words, and the last block is compared word by word again.
    """

    def __init__(self, text: np.ndarray):
        cycles = len(text) // CYCLE + 2
        # Values that occur once end every agreement at the end of the text.
        ends = mix(np.arange(1, (cycles + 2) * CYCLE - len(text) + 1, dtype=np.uint64) + np.uint64(1 << 63))
        self.text = np.concatenate([text, ends])
        places = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        block = np.zeros(len(places), np.uint64)
        for k in range(CYCLE):
            block = mix(block) + self.text[places + k]
        order, levels = self._sort(block)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [self._common_blocks(order, levels)]
        while (width := 1 << len(self.least)) < len(order):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-(width >> 1)], last[width >> 1:]))

    @staticmethod
    def _sort(block: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the sampled suffixes, and names of their first 1, 2, 4, ... blocks; a suffix's next block lies three on."""
        _, names = np.unique(block, return_inverse=True)
        levels, step = [names], len(COVER)
        while names.max() + 1 < len(names):
            follow = np.zeros(len(names), np.int64)
            follow[:-step] = names[step:] + 1
            _, names = np.unique(names * (len(names) + 1) + follow, return_inverse=True)
            levels.append(names)
            step *= 2
        return np.argsort(names), levels

    @staticmethod
    def _common_blocks(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Blocks that each suffix shares with the one before it in the order."""
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.maximum(one, other) < len(order)
            same = inside.copy()
            same[inside] = levels[level][one[inside]] == levels[level][other[inside]]
            common[same] += 1 << level
            one[same] += len(COVER) << level
            other[same] += len(COVER) << level
        return np.r_[0, common]

    def _agree(self, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Equal words from i and j on, ``most`` at most and less than a block."""
        length, going = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(CYCLE - 1):
            going &= (k < most) & (self.text[np.minimum(i + k, len(self.text) - 1)] == self.text[np.minimum(j + k, len(self.text) - 1)])
            length += going
        return length

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from places i and j on; i and j differ."""
        steps = _STEPS[i % CYCLE, j % CYCLE]
        length = self._agree(i, j, steps)
        on = np.flatnonzero(length == steps)
        a, b = i[on] + steps[on], j[on] + steps[on]
        ranks = np.sort([self.rank[len(COVER) * (x // CYCLE) + _SLOT[x % CYCLE]] for x in (a, b)], axis=0)
        low, high = ranks[0] + 1, ranks[1] + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = level == k
            blocks[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        length[on] += CYCLE * blocks + self._agree(a + CYCLE * blocks, b + CYCLE * blocks, CYCLE)
        return length


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for all periods and grid places of texts at ``starts``, in bounded parts."""
    most = sizes // 4
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    first, size = np.repeat(starts, most), np.repeat(sizes, most)
    places = -(-(size - 2 * period) // period)
    upto = np.cumsum(places)
    at = 0
    while at < len(places):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + GRID_PLACES, side="right")))
        n = places[at:stop]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q = np.repeat(period[at:stop], n)
        yield np.repeat(first[at:stop], n) + nth * q, q
        at = stop


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as arrays of 64-bit word hashes: rows (start, length, period), sorted."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # A value of its own after each text, so that nothing agrees across texts.
    text = np.concatenate([part for n, t in enumerate(texts) for part in (t, mix(np.array([n + 1], np.uint64)))])
    found = []
    for i, q in _grid(starts, sizes):
        word = text[i]
        equal = np.flatnonzero(word == text[i + q])
        equal = equal[word[equal] == text[i[equal] + 2 * q[equal]]]
        found.append((i[equal], q[equal]))
    i, q = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 2
    runs = np.empty((0, 3), np.int64)
    if len(i):
        forwards, backwards, last = Extensions(text), Extensions(text[::-1].copy()), len(text) - 1
        end = i + q + forwards.common(i, i + q)
        start = i + 1 - backwards.common(last - i, last - i - q)
        keep = end - start >= np.maximum(6, 4 * q)
        runs = np.unique(np.stack([start[keep], (end - start)[keep], q[keep]], axis=1), axis=0)
        # The same stretch is also found with multiples of its smallest period.
        runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    own = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [s, 0, 0] for a, b, s in zip(own, np.r_[own[1:], len(runs)], starts)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)] if len(runs) else words


def _in_batches(batches: Iterator[pd.DataFrame], row) -> Iterator[pd.DataFrame]:
    """Search texts together until they hold BATCH_WORDS, and make a row of each."""
    for batch in batches:
        held, amount = [], 0
        for n, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
            held.append((doc_id, text.encode().split() if text else []))
            amount += len(held[-1][1])
            if amount >= BATCH_WORDS or n == len(batch):
                runs = find_runs([HASHES.of(words) for _, words in held])
                yield pd.DataFrame([row(doc_id, words, r) for (doc_id, words), r in zip(held, runs)])
                held, amount = [], 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) of each document: its runs, and its words without the repetitions."""
    def row(doc_id: str | None, words: list[bytes], runs: np.ndarray) -> dict:
        return {"doc_id": doc_id, "runs": [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                "text": b" ".join(collapse(words, runs)).decode()}

    # doc_id passes as text, since pandas would turn whole numbers beside a null into floats.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        lambda batches: _in_batches(batches, row),
        "doc_id string, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    def row(doc_id: str | None, words: list[bytes], runs: np.ndarray) -> dict:
        best = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]), default=[None] * 3)
        lines = "".join("%d,%d,%d\n" % tuple(r) for r in runs)
        return {"doc_id": doc_id, "n_runs": len(runs), "best": None if best[0] is None else best,
                "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(),
                "collapsed_sha256": hashlib.sha256(b" ".join(collapse(words, runs))).hexdigest()}

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        lambda batches: _in_batches(batches, row),
        "doc_id string, n_runs long, best array<long>, runs_sha256 string, collapsed_sha256 string")
    start, length, period = (F.get("best", i) for i in range(3))
    return found.select(
        F.col("doc_id").cast("long"), "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
