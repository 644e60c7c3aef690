"""Finds and removes benchmark passages in training documents.

A benchmark item is cut into windows of 13 consecutive words (an item with
fewer words is one window). A document word inside any occurrence of a window
is hit. Words are runs of ASCII letters and digits and of all non-ASCII
characters, compared with A-Z lower-cased.

Every window is looked up by one anchor, its word that is rarest in the
benchmark, so a document word costs one probe of a broadcast hash table and
only words that are anchors lead to a comparison of whole windows. The
documents are read once and their texts are never shuffled.

Null and empty texts have no words and no hits. A benchmark item without words
has no windows. Items are told apart by item_id; rows that share one are one
item, and a null item_id is one item named by the empty string. Equal documents
are judged alike; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import read_table, row_key

WINDOW_WORDS = 13

#: Windows up to which the table of windows is broadcast: about 200 MB. A larger benchmark is joined by shuffling.
BROADCAST_WINDOWS = 500_000

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """The words of a text, in order; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, f"{SEPARATORS}+"), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each window (``window``) of each item with its anchor word and the anchor's place in it."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = (items.select("item", "words", F.explode(starts).alias("start"))
               .select("item", F.slice("words", F.col("start"), WINDOW_WORDS).alias("window")).distinct())
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    per_word = windows.select("item", "window", F.posexplode("window").alias("at", "word")).join(counts, "word")
    anchor = F.min_by(F.struct("word", "at"), F.struct("n", "word", "at")).alias("anchor")
    return (per_word.groupBy("item", "window").agg(anchor)
            .select("item", "window", F.col("anchor.word").alias("anchor"), F.col("anchor.at").alias("at")))


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, item, start, length): each occurrence of a window in a document.

    A document also has one row with a null ``start``, which carries its number of words.
    """
    windows = benchmark_windows(benchmark)
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    each = texts.select("doc_id", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("pos", "word"))
    first = F.col("pos") - F.col("at")  # counted from 1; position 0 holds the row of the document itself
    found = (F.slice("words", F.greatest(first, F.lit(1)), F.size("window")) == F.col("window")) & (first >= 1)
    return (each.join(windows, F.col("word") == F.col("anchor"), "left")
            .where((F.col("pos") == 0) | found)
            .select("doc_id", F.size("words").alias("n_words"), "item", first.alias("start"),
                    F.size("window").alias("length")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, hit words, the items found and whether a twentieth of its words is hit."""
    hits = find_hits(docs, benchmark)
    word = F.explode_outer(F.when(F.col("start").isNotNull(), F.sequence("start", F.col("start") + F.col("length") - 1)))
    spread = hits.select("doc_id", "n_words", "item", word.alias("word")).distinct()
    items = F.array_sort(F.collect_set("item"))  # no longer than the benchmark
    return (spread.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"),
                                         F.count_distinct("word").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which at least a twentieth is benchmark text."""
    texts = docs.select(row_key().alias("doc_id"), "text")
    bad = contamination(texts, benchmark).where("contaminated").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row_key()).join(bad, "_row", "left_anti").select(docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit word, and the separators before it, cut out of the text."""
    hits = find_hits(docs, benchmark).where("start is not null")
    cut = (hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
           .groupBy("doc_id").agg(F.collect_set("word").alias("_cut")))
    parts = F.regexp_extract_all("text", F.lit(f"{SEPARATORS}*{WORD}+"), F.lit(0))
    kept = F.filter(parts, lambda part, i: ~F.array_contains(F.col("_cut"), (i + 1).cast("int")))
    tail = F.regexp_extract("text", f"{SEPARATORS}*$", 0)
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return docs.join(cut, "doc_id", "left").withColumn("text", text).select(docs.columns)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
