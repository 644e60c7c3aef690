"""An interpolated modified Kneser-Ney language model of word pairs, counted in Spark.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased, followed by one end token for each text. The end token is also
what precedes a text's first word.

Training counts words, then pairs. The counts live in sorted arrays below a
shared folder: word hashes with their counts, and pairs of word numbers with
theirs. Pairs are dealt to shards by a monotone function of the words'
frequencies, so the shards form one sorted array and a pair with a very common
word still falls into shards of even size. Workers map the arrays into memory
and touch only the pages they look up; a worker never loads the model.

A null or empty text is just an end token. Words that training has not seen
share the probability of one unknown word. Repeated documents count as often
as they occur; other columns are ignored. A model of no documents gives every
token the probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import map_array, save_array
from encore.llm.hashing import HASHES, split_words
from encore.llm.tokens import read_table
from encore.session import materialize, scratch_dir

#: Tokens that a task holds at once, and on average in one shard of pairs.
TASK_TOKENS = 400_000
SHARD_TOKENS = 2_000_000

#: Words in one shard of the vocabulary.
SHARD_WORDS = 1_000_000

END = np.array([HASHES[b""]], np.uint64)


@dataclass
class Shards:
    """Arrays that continue one another: the first key of each, and how many values lie before it."""
    keys: list[int] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    paths: list[tuple[str, ...]] = field(default_factory=list)

    def _spread(self, bounds: list[int], wanted: np.ndarray) -> Iterator[tuple[int, slice]]:
        edges = np.r_[np.searchsorted(wanted, np.array(bounds, wanted.dtype)), len(wanted)]
        return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each of the sorted keys, or -1."""
        places = np.full(len(wanted), -1, np.int64)
        for i, part in self._spread(self.keys, wanted):
            keys = map_array(self.paths[i][0])
            at = np.minimum(np.searchsorted(keys, wanted[part]), len(keys) - 1)
            places[part] = np.where(keys[at] == wanted[part], at + self.starts[i], -1)
        return places

    def take(self, column: int, places: np.ndarray) -> np.ndarray:
        """The values of one column at sorted places."""
        values = np.zeros(len(places), np.int64)
        for i, part in self._spread(self.starts, places):
            values[part] = map_array(self.paths[i][column])[places[part] - self.starts[i]]
        return values


@dataclass
class Model:
    """Where a model's arrays lie, with the totals that its formulas need.

    ``words`` has columns hash, tokens before the word in its shard, count;
    ``tokens_before`` has the tokens before each shard; ``pairs`` has pair, count; ``links`` has a row for each word: how many words precede it,
    and how many follow it once, twice and more often.
    """
    n_tokens: int = 0
    n_words: int = 0
    words: Shards = field(default_factory=Shards)
    tokens_before: list[int] = field(default_factory=list)
    pairs: Shards = field(default_factory=Shards)
    links: Shards = field(default_factory=Shards)
    pair_classes: tuple[int, ...] = (0, 0, 0, 0)
    word_classes: tuple[int, ...] = (0, 0, 0, 0)
    n_pairs: int = 0
    n_popular: int = 0


def discounts(classes: tuple[int, ...]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and at least 3 (Chen and Goodman), from the numbers of counts 1 to 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in classes)
    y = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(raw, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with their tokens' hashes and each row's number of tokens, about TASK_TOKENS at once."""
    for batch in batches:
        hashes, sizes, start, held = [], [], 0, 0
        for i, text in enumerate(batch["text"], 1):
            words = split_words(text)
            hashes += [HASHES.of(words), END]
            sizes.append(len(words) + 1)
            held += sizes[-1]
            if held >= TASK_TOKENS or i == len(batch):
                yield batch.iloc[start:i], np.concatenate(hashes), np.array(sizes)
                hashes, sizes, start, held = [], [], i, 0


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for _, hashes, _ in _texts(batches):
        words, n = np.unique(hashes, return_counts=True)
        held, counts = _add_up(np.r_[held, words], np.r_[counts, n])
        if len(held) > TASK_TOKENS:
            yield pd.DataFrame({"word": held.view(np.int64), "n": counts})
            held, counts = held[:0], counts[:0]
    if len(held):
        yield pd.DataFrame({"word": held.view(np.int64), "n": counts})


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _word_numbers(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary, or -1."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    return model.words.find(distinct)[inverse]


def _before(numbers: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The token before each token; before a text's first one, the end token."""
    before = np.r_[end, numbers[:-1]]
    before[np.r_[0, np.cumsum(sizes)[:-1]]] = end
    return before


def train(docs: DataFrame, folder: str) -> Model:
    """Count the texts of ``docs`` and write the model's arrays below ``folder``."""
    words = materialize(docs.select("text").mapInPandas(_count_words, "word long, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")))
    totals = words.agg(F.count("n"), F.sum("n")).first()
    if not totals[0]:
        return Model()
    model = Model(n_words=totals[0], n_tokens=totals[1])
    _store_words(words, folder, model)
    _store_pairs(docs, folder, model)
    return model


def _store_words(words: DataFrame, folder: str, model: Model) -> None:
    """The vocabulary, sorted by unsigned hash; its ranges are even as hashes are."""
    shards = -(-model.n_words // SHARD_WORDS)

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _add_up(rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        paths = [save_array(folder, "words", x) for x in (hashes, np.cumsum(counts) - counts, counts)]
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "key": [str(hashes[0])], "n": [len(hashes)],
                             "tokens": [counts.sum()], "paths": [paths]})

    top = F.shiftrightunsigned("word", 33)
    shard = F.floor(top * shards / (1 << 31)).cast("int").alias("shard")
    written = (words.select(shard, "word", "n").groupBy("shard")
               .applyInPandas(write, "shard int, key string, n long, tokens long, paths array<string>"))
    place = tokens = 0
    for row in sorted(materialize(written).collect()):  # one row for each shard
        model.words.keys.append(int(row["key"]))
        model.words.starts.append(place)
        model.words.paths.append((row["paths"][0], row["paths"][1], row["paths"][2]))
        model.tokens_before.append(tokens)
        place, tokens = place + row["n"], tokens + row["tokens"]


def _store_pairs(docs: DataFrame, folder: str, model: Model) -> None:
    """Sorted pairs with their counts, then each word's numbers of neighbours."""
    shards = -(-model.n_tokens // SHARD_TOKENS)

    def tokens_before(numbers: np.ndarray) -> np.ndarray:
        own = np.searchsorted(model.words.starts, numbers, side="right") - 1
        return model.words.take(1, numbers) + np.array(model.tokens_before)[own]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = int(model.words.find(END)[0])
        for _, hashes, sizes in _texts(batches):
            numbers = _word_numbers(model, hashes)
            pairs, counts = np.unique(_before(numbers, sizes, end) << 32 | numbers, return_counts=True)
            first, second = pairs >> 32, pairs & 0xFFFFFFFF
            distinct, inverse = np.unique(second, return_inverse=True)
            share = tokens_before(distinct)[inverse] / model.n_tokens
            place = (tokens_before(first) + model.words.take(2, first) * share) / model.n_tokens
            shard = np.minimum((place * shards).astype(np.int64), shards - 1)
            edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
            yield pd.DataFrame({"shard": shard[edges[:-1]],
                                "pairs": [pairs[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])],
                                "counts": [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:])]})

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _add_up(np.frombuffer(b"".join(rows["pairs"]), np.int64),
                                np.frombuffer(b"".join(rows["counts"]), np.uint32).astype(np.int64))
        paths = [save_array(folder, "pairs", x) for x in (pairs, counts.astype(np.min_scalar_type(counts.max())))]
        classes = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        out = [(-1, rows["shard"].iloc[0], pairs[0], len(pairs), paths, classes, b"", b"")]
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        for kind, words in enumerate([second, first[counts == 1], first[counts == 2], first[counts > 2]]):
            words, n = np.unique(words, return_counts=True)
            part = words // SHARD_WORDS
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(words) else [0]
            out += [(kind, part[a], 0, 0, [], [], words[a:b].astype(np.uint32).tobytes(),
                     n[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges[:-1], edges[1:])]
        return pd.DataFrame(out, columns=["kind", "shard", "key", "n", "paths", "classes", "words", "counts"])

    stored = materialize(
        docs.select("text").mapInPandas(count, "shard long, pairs binary, counts binary").groupBy("shard")
        .applyInPandas(write, "kind int, shard long, key long, n long, paths array<string>, classes array<long>,"
                              " words binary, counts binary"))
    for row in sorted(stored.where("kind = -1").select("shard", "key", "n", "paths", "classes").collect()):
        model.pairs.keys.append(row["key"])
        model.pairs.starts.append(model.n_pairs)
        model.pairs.paths.append(tuple(row["paths"]))
        model.n_pairs += row["n"]
        model.pair_classes = tuple(a + b for a, b in zip(model.pair_classes, row["classes"]))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        table = np.zeros((4, min(SHARD_WORDS, model.n_words - shard * SHARD_WORDS)), np.uint32)
        for kind, words, counts in zip(rows["kind"], rows["words"], rows["counts"]):  # a row's words are distinct
            table[kind, np.frombuffer(words, np.uint32) - shard * SHARD_WORDS] += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"shard": [shard], "paths": [[save_array(folder, "links", x) for x in table]],
                             "classes": [[int((table[0] == k).sum()) for k in (1, 2, 3, 4)]]})

    linked = (stored.where("kind >= 0").select("kind", "shard", "words", "counts").groupBy("shard")
              .applyInPandas(link, "shard long, paths array<string>, classes array<long>"))
    for row in sorted(materialize(linked).collect()):
        model.links.starts.append(row["shard"] * SHARD_WORDS)
        model.links.paths.append(tuple(row["paths"]))
        model.word_classes = tuple(a + b for a, b in zip(model.word_classes, row["classes"]))
    model.n_popular = model.n_words - sum(model.word_classes[:2])


def token_probabilities(model: Model, numbers: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The probability of each word after the one before it; -1 stands for an unknown word."""
    if not model.n_pairs:
        return np.ones(len(numbers))
    words, inverse = np.unique(np.r_[numbers, before], return_inverse=True)
    at, previous = inverse[:len(numbers)], inverse[len(numbers):]
    known = words >= 0
    links = np.zeros((4, len(words)))
    for column in range(4):
        links[column, known] = model.links.take(column, words[known])
    off = discounts(model.word_classes)
    spread = off[1:] @ [*model.word_classes[:2], model.n_popular] / model.n_pairs
    single = (links[0] - off[np.minimum(links[0], 3).astype(int)]) / model.n_pairs + spread / (model.n_words + 1)

    off = discounts(model.pair_classes)
    total = np.zeros(len(words))
    total[known] = model.words.take(2, words[known])
    total = np.maximum(total, 1)
    rest = np.where(known, off[1:] @ links[1:] / total, 1.0)
    pairs, inverse = np.unique(before << 32 | np.maximum(numbers, 0), return_inverse=True)
    places = model.pairs.find(pairs)
    counts = np.zeros(len(pairs))
    counts[places >= 0] = model.pairs.take(1, places[places >= 0])
    counts = np.where((numbers >= 0) & (before >= 0), counts[inverse], 0)
    seen = (counts - off[np.minimum(counts, 3).astype(int)]) / total[previous]
    return seen + rest[previous] * single[at]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text) under the model and under smoothed word counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = int(model.words.find(END)[0]) if model.n_words else -1
        for rows, hashes, sizes in _texts(batches):
            numbers = _word_numbers(model, hashes)
            words, inverse = np.unique(numbers, return_inverse=True)
            counts = np.zeros(len(words))
            counts[words >= 0] = model.words.take(2, words[words >= 0])
            base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
            own = np.log10(token_probabilities(model, numbers, _before(numbers, sizes, end)))
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_tokens": sizes,
                                "n_known": np.add.reduceat((numbers >= 0).astype(np.int64), starts),
                                "base_score": np.add.reduceat(base[inverse], starts),
                                "score": np.add.reduceat(own, starts)})

    # As text, since pandas would turn whole numbers beside a null into floats.
    scored = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them; ``held_out`` marks the others."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train(docs.where(~held_out), scratch_dir(spark, "language-model"))
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", perplexity.alias("perplexity"))
