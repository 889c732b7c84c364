"""Fixity audit of two replicas of a web archive with Merkle trees.

Every record is hashed, then ordered offset ranges of each file are hashed over what they hold, level
by level up to the file. Only where two roots differ does the comparison go down, and there only
into the ranges that differ, until it reaches the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.tables import stored

# A range of the lowest level has 2^16 bytes; each level above joins 2^4 ranges.
LOWEST_BITS, LEVEL_BITS = 16, 4


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Lay ``pages`` (page_id, url, html) out as WARC records: (file, offset, record).

    A file holds the pages of ``pages_per_file`` consecutive ids, in that order; null ids have a file
    of their own, and null pages an empty block.
    """
    block = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"),
    )
    file = F.coalesce(F.floor(F.col("page_id") / pages_per_file), F.lit(-1))
    before = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    sized = pages.select(file.alias("file"), "page_id", F.octet_length(record).alias("size"), F.sha2(record, 256).alias("digest"))
    return sized.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "page_id", "digest")


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """Hash the ordered children of each range of 2^``bits`` ranges or bytes."""
    children = F.array_sort(F.collect_list(F.struct("node", "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c.node.cast("string"), c.digest)), ",")
    return nodes.groupBy("replica", "file", F.shiftright("node", bits).alias("node")).agg(F.sha2(joined, 256).alias("digest"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas (file, offset, digest): file, offset, left_digest, right_digest.

    A digest is null where the replica lacks the record. Repeated records of an offset count as one
    record with both contents. Equal replicas give no rows.
    """
    side = lambda df, name: df.select(F.lit(name).alias("replica"), "file", F.col("offset").alias("node"), "digest")
    levels = [stored(side(left, "left").unionByName(side(right, "right")), "record-digests")]
    top = levels[0].agg(F.max("node")).first()[0] or 0
    bits = LOWEST_BITS
    steps = []
    while not steps or top:
        levels.append(stored(_parents(levels[-1], bits), "range-digests"))
        steps.append(bits)
        top >>= bits
        bits = LEVEL_BITS
    differing = None
    for nodes, step in zip(reversed(levels), [None, *reversed(steps)], strict=True):
        if differing is not None:
            below = differing.select("file", F.col("node").alias("parent"))
            nodes = nodes.withColumn("parent", F.shiftright("node", step)).join(below, ["file", "parent"], "left_semi")
        of = lambda name: F.array_join(F.array_sort(F.collect_list(F.when(F.col("replica") == name, F.col("digest")))), ",")
        both = nodes.groupBy("file", "node").agg(of("left").alias("left_digest"), of("right").alias("right_digest"))
        differing = stored(both.where("left_digest != right_digest"), "differing-ranges")
    empty = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    return differing.select("file", F.col("node").alias("offset"), empty("left_digest"), empty("right_digest"))
