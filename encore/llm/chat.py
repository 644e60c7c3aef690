"""Collapses logged chat snapshots to the longest conversations and renders them.

A chat service may log a conversation again after every turn. Such a snapshot
is a prefix of a longer one and would repeat its turns in the training data.
Rolling hashes over each conversation's turns give every prefix a name; a
conversation whose whole content is a proper prefix of another is dropped with
an anti-join, and of equal conversations the one with the smallest conv_id
stays.

Turns are ordered by turn number, role and text, nulls first. Rows of one
conversation that are equal in all three count once. A null role or text
differs from an empty one and is rendered as empty. Turns without a conv_id
and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tokens import read_table


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation and two rolling hashes of the turns up to it.

    The hash of a turn covers its place, role and text; a prefix's hash is the
    exclusive or of its turns' hashes, which a running window aggregate keeps
    without collecting the conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = (F.lag("turn").over(order).eqNullSafe(F.col("turn")) & F.lag("role").over(order).eqNullSafe(F.col("role"))
            & F.lag("text").over(order).eqNullSafe(F.col("text")) & (F.row_number().over(order) > 1))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: int) -> Column:
        content = F.xxhash64(F.lit(seed), "place", F.isnull("role"), "role", F.isnull("text"), "text")
        return F.bit_xor(content).over(upto)

    return (turns.select("conv_id", "turn", "role", "text", same.alias("same")).where("not same").drop("same")
            .withColumn("place", F.row_number().over(order))
            .withColumns({"h1": rolling(1), "h2": rolling(2)}))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that are no prefix or repeat of another."""
    length = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    hashes = prefix_hashes(turns).select("conv_id", "place", "h1", "h2", length.alias("n_turns"))
    whole = hashes.where(F.col("place") == F.col("n_turns"))
    prefixes = hashes.where(F.col("place") < F.col("n_turns")).select("place", "h1", "h2").distinct()
    first = whole.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    return (first.join(prefixes, ["place", "h1", "h2"], "left_anti")
            .select("conv_id", F.col("place").alias("n_turns")))


def render(turns: DataFrame, *keys: str, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One training text for each conversation (``keys``): begin, role, line break, text, end and line break for each turn."""
    def rendered(turn: Column) -> Column:
        return F.concat(F.lit(begin), F.coalesce(turn["role"], F.lit("")), F.lit("\n"),
                        F.coalesce(turn["text"], F.lit("")), F.lit(f"{end}\n"))

    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(*keys).agg(F.array_join(F.transform(ordered, rendered), "").alias("text"))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): every maximal conversation, rendered.

    The turns are dealt by conversation once; hashing and rendering share that
    exchange, so texts cross the network a single time.
    """
    turns = (turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
             .repartition("conv_id"))
    return render(turns.join(maximal_conversations(turns), "conv_id"), "conv_id", "n_turns")


def training_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All maximal conversations of the chat log, rendered for training."""
    return collapse_snapshots(read_table(spark, source_dir, "conversations"))
