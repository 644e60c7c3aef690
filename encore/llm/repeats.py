"""Removes passages that occur more than once in a corpus, found with suffix arrays.

Every byte that lies in a string of 200 bytes which also starts anywhere else,
in the same document or another, is removed. Strings never cross documents.

One suffix array over a whole corpus would have to fit one machine, so the
strings are first dealt to shards by content. Of the 40-byte pieces in a
string, the one with the least hash is its anchor; neighbouring strings mostly
share their anchor and form one context, about 80 strings in 280 bytes. Equal
strings have equal anchors, so:

1. Contexts (a row for about 80 bytes) are grouped by anchor. An anchor that
   occurs once has no repeated strings. A context that occurs twice as a whole
   is repeated entirely, which settles all but the edges of repeated passages.
2. The distinct contexts of an anchor with unsettled ones meet in one shard. A
   suffix array of the shard, built by induced sorting, and the common prefixes
   of neighbours in it tell which strings are repeated.
3. An anchor with very many distinct contexts would fill a shard alone. Its
   strings are compared one by one instead, grouped by their hashes.

Null and empty texts have no bytes and stay as they are, as do texts shorter
than a string. Every row is a text of its own, also when its doc_id is null or
repeated; equal rows repeat each other. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.hashing import mix
from encore.llm.suffix_array import prefix_sums, range_hashes, suffix_array
from encore.llm.tokens import read_table, row_key
from encore.session import materialize

#: Bytes of the pieces that anchors are chosen from.
ANCHOR_BYTES = 40

#: Strings of a long text that are looked at together.
SEGMENT = 1 << 20

#: Bytes of contexts in one suffix array, about 120 MB of working memory.
SHARD_BYTES = 2_000_000

#: Distinct contexts of an anchor up to which they share a suffix array.
SHARED_CONTEXTS = 5_000

CONTEXTS = "anchor long, context long, row long, first long, strings long, again boolean"


def find_contexts(text: bytes, size: int) -> tuple[np.ndarray, ...]:
    """The contexts of a text: anchor hash, content hash, first string, number of strings, whether it repeats at once."""
    parts = [_segment_contexts(text[at:at + SEGMENT + size - 1], at, size)
             for at in range(0, len(text) - size + 1, SEGMENT)]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 5


def _segment_contexts(text: bytes, at: int, size: int) -> tuple[np.ndarray, ...]:
    symbols = np.frombuffer(text, np.uint8)
    n, width = len(symbols) - size + 1, size - ANCHOR_BYTES + 1
    sums = prefix_sums(symbols)
    places = np.arange(len(symbols) - ANCHOR_BYTES + 1)
    pieces = mix(range_hashes(sums, places, places + ANCHOR_BYTES))
    # The place in the low bits makes values unique and the first of equal pieces the least.
    low = np.uint64((1 << 21) - 1)
    values = np.full(-(-len(pieces) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    values[:len(pieces)] = (pieces & ~low) | places.astype(np.uint64)
    blocks = values.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(since[:n], upto[width - 1:width - 1 + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], n]
    content = mix(range_hashes(sums, first, last + size - 1) ^ (last - first).astype(np.uint64)).view(np.int64)
    anchor = pieces[anchors[first]].view(np.int64)
    # A run of one symbol gives the same context again and again: one row for all of them.
    new = np.r_[True, content[1:] != content[:-1]]
    again = np.diff(np.r_[np.flatnonzero(new), len(new)]) > 1
    first, last = first[new], np.r_[first[new][1:], n]
    return anchor[new], content[new], first + at, last - first, again


def _contexts(size: int):
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, ids = [], []
            for row, text in zip(batch["row"], batch["text"]):
                if text and len(data := text.encode()) >= size:
                    found.append(find_contexts(data, size))
                    ids.append(np.full(len(found[-1][0]), row))
            if found:
                anchor, context, first, strings, again = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"anchor": anchor, "context": context, "row": np.concatenate(ids),
                                    "first": first, "strings": strings, "again": again})
    return contexts


def _cut_contexts(size: int):
    """The bytes of unsettled contexts; of crowded anchors, each string's hash instead."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, amount = [], 0
            for row, text, wanted in zip(batch["row"], batch["text"], batch["wanted"]):
                data = text.encode()
                for w in wanted:
                    first, strings = w["first"], w["strings"]
                    part = data[first:first + strings + size - 1]
                    if w["crowded"]:
                        starts = np.arange(strings)
                        key = range_hashes(prefix_sums(np.frombuffer(part, np.uint8)), starts, starts + size).view(np.int64)
                        held.append((key, np.full(strings, row), first + starts, np.ones(strings, np.int64), np.full(strings, None)))
                    else:
                        content = np.empty(1, object)
                        content[0] = part
                        held.append(([w["anchor"]], [row], [first], [strings], content))
                    amount += strings + len(part)
                    if amount > SHARD_BYTES:
                        yield _frame(held)
                        held, amount = [], 0
            if held:
                yield _frame(held)

    def _frame(held: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["key", "row", "first", "strings", "content"], map(np.concatenate, zip(*held)))))
    return cut


def repeated_strings(contents: list[bytes], strings: np.ndarray, size: int) -> list[np.ndarray]:
    """For each context, which of its first ``strings`` strings of ``size`` bytes occur elsewhere in the shard."""
    text = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8).astype(np.int16) + 1  # no UTF-8 text has 255
    text[-1] = 0
    starts = np.cumsum([0] + [len(c) + 1 for c in contents[:-1]])
    order = suffix_array(text)
    real = np.zeros(len(text), bool)
    for start, n in zip(starts, strings):
        real[start:start + n] = True
    order = order[real[order]]
    content = range_hashes(prefix_sums(text), order, order + size)
    same = content[1:] == content[:-1]  # neighbours with a common prefix of at least ``size``
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.r_[False, same] | np.r_[same, False]
    return [repeated[start:start + n] for start, n in zip(starts, strings)]


def _sort_shards(size: int):
    """Spans of repeated strings; rows arrive sorted by anchor, and an anchor's rows stay together."""
    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        found = repeated_strings(rows["content"].tolist(), rows["strings"].to_numpy(), size)
        for row, first, repeated in zip(rows["row"], rows["first"], found):
            edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
            out += [(row, first + a, first + b + size - 1) for a, b in edges.reshape(-1, 2)]
        return pd.DataFrame(out, columns=["row", "start", "stop"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_bytes = [], 0
        for batch in batches:
            held.append(batch)
            held_bytes += batch["content"].str.len().sum()
            if held_bytes > SHARD_BYTES:
                rows = pd.concat(held, ignore_index=True)
                last = rows["key"].searchsorted(rows["key"].iloc[-1])  # the last anchor may go on
                if last:
                    yield spans(rows.iloc[:last])
                held = [rows.iloc[last:]]
                held_bytes = held[0]["content"].str.len().sum()
        if held:
            yield spans(pd.concat(held, ignore_index=True))
    return sort


def repeated_spans(docs: DataFrame, size: int = 200) -> DataFrame:
    """(row, start, stop): byte ranges of the rows (``row_key``) of ``docs`` covered by strings that occur elsewhere.

    Ranges may overlap.
    """
    texts = docs.select(row_key().alias("row"), "text")
    contexts = texts.mapInPandas(_contexts(size), CONTEXTS).repartition("anchor")
    anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "context")
    nth = F.row_number().over(same.orderBy("row", "first"))
    rows = (contexts.withColumns({"nth": nth, "settled": (F.count(F.lit(1)).over(same) > 1) | F.max("again").over(same)})
            .withColumns({"n": F.count(F.lit(1)).over(anchor), "distinct": F.sum(F.when(F.col("nth") == 1, 1)).over(anchor),
                          "unsettled": F.max(~F.col("settled")).over(anchor)}))
    found = materialize(rows.where("settled or (n > 1 and nth = 1)").select(
        "anchor", "row", "first", "strings", "settled",
        (F.col("unsettled") & (F.col("distinct") > 1) & (F.col("nth") == 1)).alias("compare"),
        (F.col("distinct") > SHARED_CONTEXTS).alias("crowded")))
    whole = found.where("settled").select("row", F.col("first").alias("start"),
                                          (F.col("first") + F.col("strings") + size - 1).alias("stop"))
    wanted = (found.where("compare").groupBy("row")  # bounded by the document's length
              .agg(F.collect_list(F.struct("anchor", "first", "strings", "crowded")).alias("wanted")))
    parts = materialize(texts.join(wanted, "row").mapInPandas(
        _cut_contexts(size), "key long, row long, first long, strings long, content binary"))
    edges = (parts.where("content is not null").repartition("key").sortWithinPartitions("key")
             .mapInPandas(_sort_shards(size), "row long, start long, stop long"))
    single = parts.where("content is null")
    twice = single.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = single.join(twice, "key", "left_semi").select(
        "row", F.col("first").alias("start"), (F.col("first") + size).alias("stop"))
    return whole.unionByName(edges).unionByName(crowded)


def merge_spans(spans: list) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching ranges that cover the same bytes."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _kept(data: bytes, gone: list[tuple[int, int]]) -> Iterator[bytes]:
    edges = [0, *(x for span in gone for x in span), len(data)]
    return (data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the bytes (``kept``) that are left of each document."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = (text or "").encode()
                gone = merge_spans(spans) if spans is not None else []
                kept = b"".join(_kept(data, gone))
                rows.append((doc_id, kept, len(data), len(data) - len(kept), len(gone)))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, size).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    # doc_id passes as text, since pandas would turn whole numbers beside a null into floats.
    left = (docs.select(F.col("doc_id").cast("string"), "text", row_key().alias("row")).join(spans, "row", "left")
            .mapInPandas(remove, "doc_id string, kept binary, n_bytes long, n_removed long, n_spans long"))
    return left.withColumn("doc_id", F.col("doc_id").cast("long"))


def cut_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` with repeated strings cut out of the text.

    A character of which only some bytes are left goes as well, and ``n_chars``,
    where there is such a column, follows the new text.
    """
    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None or text is None else b"".join(_kept(text.encode(), merge_spans(found))).decode(errors="ignore")
                          for text, found in zip(texts, spans)], dtype=object)

    spans = (repeated_spans(docs, size).withColumnRenamed("row", "_row").groupBy("_row")
             .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))
    joined = docs.withColumn("_row", row_key()).join(spans, "_row", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without("text", "_spans"))
    cut = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", changed)
    return cut.select(docs.columns)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    left = remove_repeats(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
