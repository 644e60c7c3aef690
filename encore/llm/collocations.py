"""Finds phrases whose words occur together far more often than apart.

Each task counts the phrases of its texts and builds a transducer from them: an
acyclic automaton that reads a phrase and gives its count (``CountTransducer``).
Transducers are cut by ranges of two-word prefixes; those of one range meet in one
task, where they are united and their counts summed. What a phrase's parts count is
then read from the united transducers, joined along the words that they share. Only
phrases that reach the least count are kept for that, and no part of a phrase occurs
less often than the phrase.

Words are told apart by 64-bit hashes with the language mixed in. A null language
counts as ``und``. Null and empty texts have no words. Equal documents count as often
as they occur; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.hashing import HASHES, mix
from encore.llm.tokens import read_table
from encore.session import materialize

#: Words that a task counts at once, and on average in one range of prefixes.
TASK_WORDS = 400_000
RANGE_WORDS = 500_000

#: The byte 255, which no UTF-8 text holds, stands for the marks that end a piece of text.
BREAK = b"\xff"
PIECE_MARKS = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


class CountTransducer(NamedTuple):
    """Counts of phrases of two and three words as a minimal acyclic automaton.

    Prefixes (``first``, ``second``), sorted by ``prefix_order``, have a ``count`` each and
    lead to a ``state``. A state's arcs, ``start[state]:start[state + 1]``, are labelled with
    the third word (``third``) and weighted with the count of the whole phrase. Prefixes
    that go on in the same way share one state.
    """
    first: np.ndarray
    second: np.ndarray
    count: np.ndarray
    state: np.ndarray
    start: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, count: np.ndarray, owner: np.ndarray, third: np.ndarray,
              weight: np.ndarray, ranges: int = 1) -> CountTransducer:
        """From distinct sorted prefixes and the third words that follow them, sorted by prefix (``owner``) and word.

        Only prefixes of one range share states, and states lie in the order of the ranges.
        """
        n = len(first)
        edges = np.searchsorted(owner, np.arange(n + 1))
        sums = np.r_[np.uint64(0), np.cumsum(mix(mix(third) + weight.astype(np.uint64)))]
        mark, own = sums[edges[1:]] - sums[edges[:-1]], range_of(prefix_order(first, second), ranges)
        order = np.lexsort((mark, own))
        new = np.r_[True, (mark[order[1:]] != mark[order[:-1]]) | (own[order[1:]] != own[order[:-1]])][:n]
        state = np.empty(n, np.int64)
        state[order] = np.cumsum(new) - 1
        chosen = order[new]
        sizes = np.diff(edges)[chosen]
        start = np.r_[0, np.cumsum(sizes)]
        arcs = np.repeat(edges[chosen] - start[:-1], sizes) + np.arange(start[-1])
        return cls(first, second, count, state, start, third[arcs], weight[arcs])

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(prefix, third word, count) of every phrase of three words."""
        sizes = np.diff(self.start)[self.state]
        ends = np.cumsum(sizes)
        arcs = np.repeat(self.start[self.state] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.repeat(np.arange(len(self.first)), sizes), self.third[arcs], self.weight[arcs]

    def cut(self, ranges: int) -> Iterator[tuple[int, CountTransducer]]:
        """The transducer of each range of prefixes; it has to be built for as many ranges."""
        for own, a, b in range_slices(prefix_order(self.first, self.second), ranges):
            state = self.state[a:b]
            low, high = state.min(), state.max() + 1
            start = self.start[low:high + 1]
            yield own, CountTransducer(self.first[a:b], self.second[a:b], self.count[a:b], state - low, start - start[0],
                                       self.third[start[0]:start[-1]], self.weight[start[0]:start[-1]])

    @classmethod
    def unite(cls, parts: list[CountTransducer]) -> CountTransducer:
        """One transducer that gives the sums of all counts."""
        first, second, count = (np.concatenate([p[k] for p in parts]) for k in range(3))
        order, new = sorted_groups(prefix_order(first, second))
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        at = np.flatnonzero(new)
        total = np.add.reduceat(count[order], at)
        owners, thirds, weights, before = [], [], [], 0
        for part in parts:
            owner, third, weight = part.phrases()
            owners.append(place[before:before + len(part.first)][owner])
            thirds.append(third)
            weights.append(weight)
            before += len(part.first)
        return cls.build(first[order[at]], second[order[at]], total,
                         *sum_phrases(np.concatenate(owners), np.concatenate(thirds), np.concatenate(weights)))

    def pack(self) -> bytes:
        """All arrays in one value, small numbers in few bytes."""
        small = [x if x.dtype == np.uint64 else x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in self]
        head = np.array([(len(x), x.itemsize) for x in small], np.int64)
        return head.tobytes() + b"".join(x.tobytes() for x in small)

    @classmethod
    def unpack(cls, data: bytes) -> CountTransducer:
        head = np.frombuffer(data, np.int64, 2 * len(cls._fields)).reshape(-1, 2)
        arrays, at = [], head.nbytes
        for name, (n, size) in zip(cls._fields, head.tolist()):
            values = np.frombuffer(data, f"<u{size}", n, at)
            arrays.append(values if name in ("first", "second", "third") else values.astype(np.int64))
            at += n * size
        return cls(*arrays)


def prefix_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Prefixes are sorted by this hash, so ranges of them are even, also those of a very common first word."""
    return mix(mix(first) + second)


def range_of(order: np.ndarray, ranges: int) -> np.ndarray:
    return ((order >> np.uint64(33)).astype(np.int64) * ranges) >> 31


def range_slices(order: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """Each range that occurs in the sorted values, and where it begins and ends."""
    own = range_of(order, ranges)
    edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]).tolist() if len(own) else []
    return ((int(own[a]), a, b) for a, b in zip(edges[:-1], edges[1:]))


def sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and where in it a new key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)]


def sum_phrases(owner: np.ndarray, third: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, third word), sorted, with the sums of their weights."""
    order = np.lexsort((third, owner))
    owner, third = owner[order], third[order]
    at = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (third[1:] != third[:-1])][:len(owner)])
    return owner[at], third[at], np.add.reduceat(weight[order], at) if len(at) else weight[:0]


def count_phrases(words: np.ndarray, ranges: int = 1) -> CountTransducer:
    """The phrases in a run of word hashes, in which 0 parts the pieces."""
    pair = np.flatnonzero((words[:-1] != 0) & (words[1:] != 0))
    order, new = sorted_groups(prefix_order(words[pair], words[pair + 1]))
    at = np.flatnonzero(new)
    owner = np.empty(len(pair), np.int64)
    owner[order] = np.cumsum(new) - 1
    longer = np.flatnonzero(np.r_[words, 0][pair + 2] != 0)
    count = np.diff(np.r_[at, len(pair)])
    first = pair[order[at]]
    return CountTransducer.build(words[first], words[first + 1], count,
                                 *sum_phrases(owner[longer], words[pair[longer] + 2], np.ones(len(longer), np.int64)), ranges)


#: A transducer, or single words of one language: their text, hashes and counts.
COUNTS = "range long, transducer binary, lang string, words binary, hashes binary, counts binary"


def _count(ranges: int):
    """The counts of a task's texts, a row for each range of prefixes or words."""
    columns = [field.split()[0] for field in COUNTS.split(", ")]

    def flush(words: list[bytes], langs: list[str], sizes: list[int]) -> pd.DataFrame:
        hashes = HASHES.of(words)
        names, own = np.unique(np.array(langs, object), return_inverse=True)
        salts = mix(np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64))  # a word may be named like a language
        own = np.repeat(own, sizes)
        hashes = np.where(hashes == HASHES[BREAK], np.uint64(0), mix(hashes + salts[own]) | np.uint64(1))
        rows = [(r, t.pack(), None, None, None, None) for r, t in count_phrases(hashes, ranges).cut(ranges)]
        for lang, name in enumerate(names):
            place = np.flatnonzero((own == lang) & (hashes != 0))
            known, at, n = np.unique(hashes[place], return_index=True, return_counts=True)
            rows += [(r, None, name, b" ".join([words[i] for i in place[at[a:b]]]), known[a:b].tobytes(), n[a:b].tobytes())
                     for r, a, b in range_slices(known, ranges)]
        return pd.DataFrame(rows, columns=columns, dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, langs, sizes = [], [], []
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = text.encode().lower().translate(PIECE_MARKS).replace(BREAK, b" \xff ").split() if text else []
                words += found
                words.append(BREAK)
                langs.append(lang)
                sizes.append(len(found) + 1)
                if len(words) > TASK_WORDS:
                    yield flush(words, langs, sizes)
                    words, langs, sizes = [], [], []
        if words:
            yield flush(words, langs, sizes)
    return count


FOUND = "lang string, word string, first long, second long, third long, n long"


def _unite(least: int):
    """What a range counts in all tasks together.

    Phrases that reach the least count (``third`` is null for those of two words), single words that do
    (``first`` is their hash), and a row with the number of all words of each language.
    """
    columns = [field.split()[0] for field in FOUND.split(", ")]

    def frame(*values) -> pd.DataFrame:
        n = len(values[-1])
        return pd.DataFrame({c: np.full(n, None) if v is None else v for c, v in zip(columns, values)}, dtype=object)

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if parts := [CountTransducer.unpack(x) for x in rows["transducer"] if x is not None]:
            united = CountTransducer.unite(parts)
            owner, third, weight = united.phrases()
            longer, pairs = np.flatnonzero(weight >= least), np.flatnonzero(united.count >= least)
            first, second = united.first.view(np.int64), united.second.view(np.int64)
            out = [frame(None, None, first[pairs], second[pairs], None, united.count[pairs]),
                   frame(None, None, first[owner[longer]], second[owner[longer]], third[longer].view(np.int64), weight[longer])]
        for lang, own in rows[rows["transducer"].isna()].groupby("lang"):
            hashes, counts = (np.frombuffer(b"".join(own[c]), np.int64) for c in ("hashes", "counts"))
            order, new = sorted_groups(hashes)
            at = np.flatnonzero(new)
            total = np.add.reduceat(counts[order], at)
            often = total >= least
            words = b" ".join(own["words"]).split(b" ")
            out += [frame(np.full(often.sum(), lang), np.array([words[i].decode() for i in order[at[often]]], object),
                          hashes[order[at[often]]], None, None, total[often]),
                    frame(np.array([lang], object), None, None, None, None, total.sum(keepdims=True))]
        return pd.concat(out)
    return unite


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """Phrases of ``docs`` (lang, text) of two or three words that occur at least ``least`` times.

    Returns (lang, phrase, a, l, r, n, score): the counts of the phrase, of its first and its second part
    and of all words of the language, where the phrase is cut so that score = 1,000,000 a² / (l r) is least.
    A phrase is left out if a longer one holds it in at least ``covered_percent`` of its occurrences.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, size // 6 // RANGE_WORDS)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = materialize(texts.mapInPandas(_count(ranges), COUNTS).groupBy("range").applyInPandas(_unite(least), FOUND))
    totals = found.where("first is null").groupBy("lang").agg(F.sum("n").alias("total"))
    words = found.where("word is not null").select("lang", "word", F.col("first").alias("hash"), "n")
    phrases = found.where("second is not null").drop("lang", "word")

    def word(column: str) -> DataFrame:
        return words.select(F.col("hash").alias(column), F.col("word").alias(f"{column}_word"), F.col("n").alias(f"{column}_n"))

    pairs, triples = phrases.where("third is null").drop("third"), phrases.where("third is not null")
    tail = pairs.toDF("second", "third", "tail_n")
    triples = (triples.join(pairs.withColumnRenamed("n", "head_n"), ["first", "second"]).join(tail, ["second", "third"])
               .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third"))
    holding = triples.select("first", "second", "n").union(triples.select("second", "third", "n"))
    holding = holding.groupBy("first", "second").agg(F.max("n").alias("held"))
    covered = F.coalesce(100 * F.col("held") >= covered_percent * F.col("n"), F.lit(False))
    pairs = (pairs.join(holding, ["first", "second"], "left").where(~covered)
             .join(word("first"), "first").join(word("second"), "second"))

    def cut(left: str, right: str, k: int) -> Column:
        """The phrase cut after k words; decimals, as the products may pass 64 bits."""
        score = F.expr(f"cast(n as decimal(16, 0)) * cast(n as decimal(15, 0)) * 1000000 div (cast({left} as decimal(19, 0)) * {right})")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    phrases = pairs.select("first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                           cut("first_n", "second_n", 1).alias("best")).unionByName(
        triples.select("first", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
                       F.least(cut("first_n", "tail_n", 1), cut("head_n", "third_n", 2)).alias("best")))
    return (phrases.join(words.select(F.col("hash").alias("first"), "lang"), "first").join(totals, "lang")
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))


def top_collocations(docs: DataFrame, k: int = 2000) -> DataFrame:
    """The ``k`` best collocations of each language, ranked by score, count and text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return top_collocations(read_table(spark, source_dir, "documents"))
