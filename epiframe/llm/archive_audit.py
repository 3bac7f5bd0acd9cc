"""Fixity audit of web archive replicas with Merkle trees.

Every record's SHA-256 is a leaf. Leaves are joined by ordered ranges of byte
offsets within their file, and those ranges again, up to one root per file. Two
replicas are compared root by root; only below a root or range that differs are
the next smaller ranges compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.sources.scratch import ScratchTables

RANGE_BITS = 16
FANOUT_BITS = 4
FILE_RECORDS = 1_000


def unplaced_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC/1.1 resource records (file, page_id, size, record), about a thousand to a file.

    Null addresses and contents are written as empty.
    """
    files = pages.count() // FILE_RECORDS + 1
    body, url = F.coalesce("html", F.lit("")).cast("binary"), F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n")
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    records = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"), "page_id", record.alias("record"))
    return records.select("file", "page_id", F.length("record").cast("long").alias("size"), "record")


def placed(records: DataFrame, tie: str) -> DataFrame:
    """Records with their ``offset`` in their file, in the order of ``page_id`` and then of ``tie``.

    All columns are shuffled, so contents should be replaced by their digests first wherever these suffice.
    """
    order = Window.partitionBy("file").orderBy("page_id", tie).rowsBetween(Window.unboundedPreceding, 0)
    return records.withColumn("offset", F.sum("size").over(order) - F.col("size")).drop("size")


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC/1.1 records in their files: (file, offset, page_id, record)."""
    return placed(unplaced_records(pages), "record").select("file", "offset", "page_id", "record")


def merkle_levels(leaves: DataFrame, levels: int, scratch: ScratchTables, name: str) -> list[DataFrame]:
    """Tree levels from the records' hashes (file, place, digest) up to one root per file.

    Records that share an offset by mistake count as one range's records in the order of their hashes.
    """
    out = [leaves]
    for level in range(1, levels + 1):
        shift = RANGE_BITS if level == 1 else FANOUT_BITS
        place = F.shiftright("place", shift) if level < levels else F.lit(0).cast("long")
        parts = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.concat_ws(";", F.transform(parts, lambda p: F.concat_ws(":", p["place"].cast("string"), p["digest"])))
        up = out[-1].withColumn("up", place).groupBy("file", F.col("up").alias("place")).agg(F.sha2(joined, 256).alias("digest"))
        out.append(scratch.save(up, f"{name}-{level}"))
    return out


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (file, offset, record) that the two copies do not share.

    Returns ``file``, ``offset`` and ``problem``: ``changed``, ``missing`` from
    the replica, or ``added`` in it. Identical copies give no rows. Rows without
    a file or offset cannot be placed and are left out. Instead of ``record``, a
    copy may hold its SHA-256 as ``digest``. Contents are hashed as they are
    read; only digests are stored and shuffled.
    """
    scratch = ScratchTables(original.sparkSession, "archive-audit")

    def leaves(copy: DataFrame, name: str) -> DataFrame:
        digest = F.col("digest") if "digest" in copy.columns else F.sha2("record", 256)
        known = copy.where("file IS NOT NULL AND offset IS NOT NULL")
        return scratch.save(known.select("file", F.col("offset").alias("place"), digest.alias("digest")), f"{name}-0")

    copies = {name: leaves(copy, name) for name, copy in (("original", original), ("replica", replica))}
    longest = max(t.agg(F.max("place")).first()[0] or 0 for t in copies.values())
    levels = 2 + max(0, -(-(longest.bit_length() - RANGE_BITS) // FANOUT_BITS))
    ours, theirs = (merkle_levels(t, levels, scratch, name) for name, t in copies.items())
    suspect = None
    for level in range(levels, -1, -1):
        a, b = ours[level], theirs[level]
        if suspect is not None:
            shift = RANGE_BITS if level == 0 else FANOUT_BITS
            up = F.shiftright("place", shift) if level + 1 < levels else F.lit(0).cast("long")
            a, b = (t.withColumn("up", up).join(suspect, ["file", "up"], "left_semi").drop("up") for t in (a, b))
        if level == 0:
            a, b = (t.groupBy("file", "place").agg(F.array_sort(F.collect_list("digest")).alias("digest")) for t in (a, b))
        both = a.join(b.withColumnRenamed("digest", "other"), ["file", "place"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
        suspect = both.select("file", F.col("place").alias("up"))
    problem = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return both.select("file", F.col("place").alias("offset"), problem.alias("problem"))
