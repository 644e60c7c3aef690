"""Audits replicas of WARC archives with Merkle trees.

Each record is hashed once. The records of an archive that start within the
same 64 KiB form a leaf range, 16 ranges form a node, and so on up to the
archive's root, so a node's hash covers an ordered range of offsets. Two
replicas are compared from the roots down, and only the branches that differ
are followed, until the records at fault are known.

Only record hashes and tree nodes are ever exchanged, never contents. An
archive or record that one side lacks counts as different. Equal archives give
no rows, as do empty tables. Null urls and contents are written as empty ones;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize

#: Offsets in a leaf range; each level above joins 2^4 = 16 ranges, up to 2^32 bytes below the root.
LEAF_BITS, LEVEL_BITS, LEVELS = 16, 4, 4

#: Consecutive page_ids that share an archive.
ARCHIVE_PAGES = 1000


def warc_record(page_id: str, url: str, html: str) -> Column:
    """A page as a WARC 1.1 resource record."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col(page_id).cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame) -> DataFrame:
    """(archive, record, offset, length, digest) of ``pages`` (page_id, url, html) laid out in order of page_id."""
    record = pages.select(F.floor(F.col("page_id") / ARCHIVE_PAGES).alias("archive"), F.col("page_id").alias("record"),
                          warc_record("page_id", F.col("url"), F.col("html")).alias("content"))
    hashed = record.select("archive", "record", F.octet_length("content").cast("long").alias("length"),
                           F.sha2("content", 256).alias("digest"))
    order = Window.partitionBy("archive").orderBy("record", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree's nodes (archive, node, hash), from the leaf ranges to the roots."""
    def level(children: DataFrame, node: Column) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct("place", "hash")))  # bounded by the range
        return (children.groupBy("archive", node.alias("node"))
                .agg(F.sha2(F.concat_ws(",", F.transform(ordered, lambda x: F.concat_ws(":", x["place"], x["hash"]))), 256)
                     .alias("hash")))

    nodes = level(records.select("archive", F.col("offset").alias("place"), F.col("digest").alias("hash")),
                  F.shiftright("place", LEAF_BITS))
    levels = [nodes]
    for _ in range(LEVELS - 1):
        nodes = level(nodes.withColumnRenamed("node", "place"), F.shiftright("place", LEVEL_BITS))
        levels.append(nodes)
    levels.append(level(nodes.withColumnRenamed("node", "place"), F.lit(0).cast("long")))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``original`` and ``replica`` (as ``archive_records`` gives them) that do not match.

    ``status`` is changed, missing (from the replica), extra (only there) or
    moved (same content at another offset).
    """
    original, replica = materialize(original), materialize(replica)
    differing = None
    for depth, (ours, theirs) in enumerate(zip(merkle_levels(original)[::-1], merkle_levels(replica)[::-1])):
        if differing is not None:  # only children of nodes that differ
            parent = F.shiftright("node", LEVEL_BITS) if depth > 1 else F.lit(0).cast("long")
            ours, theirs = (x.withColumn("parent", parent).join(differing, ["archive", "parent"], "left_semi")
                            for x in (ours, theirs))
        both = ours.alias("a").join(theirs.alias("b"), ["archive", "node"], "full")
        unequal = both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        differing = materialize(unequal.select("archive", F.col("node").alias("parent")))
    suspects = [x.withColumn("parent", F.shiftright("offset", LEAF_BITS)).join(differing, ["archive", "parent"], "left_semi")
                for x in (original, replica)]
    both = suspects[0].alias("a").join(suspects[1].alias("b"), ["archive", "record"], "full")
    status = (F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra")
              .when(F.col("a.digest") != F.col("b.digest"), "changed").when(F.col("a.offset") != F.col("b.offset"), "moved"))
    return both.select("archive", "record", status.alias("status"), F.col("a.offset").alias("offset"),
                       F.col("a.length").alias("length"), F.col("a.digest").alias("digest"),
                       F.col("b.digest").alias("replica_digest")).where("status is not null")
