"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree starts with all documents. Each node is split along its widest
metadata dimension at the weighted median of bytes (for an odd number of
shards, at the matching share), until every leaf is one shard. Documents that
look alike in length, language and source so end up near each other. Copies of
a text stay in one shard unless together they fill more than an eighth of it;
larger groups are dealt into parts.

Medians are found digit by digit from sums of bytes per range of values, so the
driver only sees one row per node, and no task gets a node's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.sources.scratch import ScratchTables

#: A split key has three digits of so many bits: 20 bits of the value, then 19 of the text's hash for ties.
DIGIT_BITS, DIGITS = 13, 3
TIE_BITS = 19
VALUE_BITS = DIGIT_BITS * DIGITS - TIE_BITS
#: Groups of copies above this share of a shard are dealt into parts.
GROUP_SHARE = 1 / 8
SLOT_ROWS = 100_000


@dataclass
class Node:
    """A part of the tree: the rows ``where`` holds for, to become ``shards`` shards from ``first`` on."""

    where: Column
    first: int
    shards: int


def text_order(column: str) -> Column:
    """A number that orders text by its first six bytes; 0 for null."""
    head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(0.0))


def _of(nodes: list[Node], value) -> Column:
    """For each row, what ``value`` gives for its node."""
    out = F.lit(None)
    for k, node in enumerate(nodes):
        out = F.when(node.where, value(k, node)).otherwise(out)
    return out


def _split(points: DataFrame, nodes: list[Node], keys: list[str]) -> list[Node]:
    """Split every node in two along its widest dimension, bytes in proportion to shards."""
    spans = [(F.max(k) - F.min(k)).alias(k) for k in keys]
    found = {r["node"]: r for r in points.groupBy(_of(nodes, lambda k, n: F.lit(k)).alias("node")).agg(F.sum("weight").alias("weight"), *spans).where("node IS NOT NULL").collect()}
    empty = {"weight": 0, **{k: 0 for k in keys}}
    found = {k: found.get(k, empty) for k in range(len(nodes))}
    widest = [max(keys, key=lambda key: found[k][key]) for k in range(len(nodes))]
    left = [n.shards // 2 for n in nodes]
    wanted = [found[k]["weight"] * left[k] / n.shards for k, n in enumerate(nodes)]
    below, prefix = [0] * len(nodes), [0] * len(nodes)
    rows = points.select(_of(nodes, lambda k, n: F.lit(k)).alias("node"), _of(nodes, lambda k, n: F.col(widest[k])).alias("key"), "weight")
    for digit in range(DIGITS - 1, -1, -1):
        shift = digit * DIGIT_BITS
        at = {k: F.lit(p) for k, p in enumerate(prefix)}
        inside = F.shiftright("key", shift + DIGIT_BITS) == F.element_at(F.array(*at.values()), F.col("node") + 1)
        sums = rows.where(inside).groupBy("node", F.shiftright("key", shift).alias("step")).agg(F.sum("weight").alias("weight"))
        up_to = F.sum("weight").over(Window.partitionBy("node").orderBy("step"))
        before = F.element_at(F.array(*map(F.lit, below)), F.col("node") + 1)
        target = F.element_at(F.array(*map(F.lit, wanted)), F.col("node") + 1)
        crossing = (
            sums.withColumn("above", before + up_to)
            .withColumn("short", F.col("above") < target)
            .groupBy("node")
            .agg(
                F.max(F.when(F.col("short"), F.col("above"))).alias("below"),
                F.min(F.when(~F.col("short"), F.struct("step", "above"))).alias("at"),
            )
        )
        for r in crossing.where("at IS NOT NULL").collect():
            k = r["node"]
            below[k], prefix[k] = r["below"] if r["below"] is not None else below[k], r["at"]["step"]
            if not digit and r["at"]["above"] - wanted[k] < wanted[k] - below[k]:
                prefix[k] += 1  # the crossing step itself is better off on the left
    out = []
    for k, n in enumerate(nodes):
        low = F.col(widest[k]) < prefix[k]
        out += [Node(n.where & low, n.first, left[k]), Node(n.where & ~low, n.first + left[k], n.shards - left[k])]
    return out


def shard_documents(
    docs: DataFrame,
    dimensions: dict[str, Column],
    shards: int | None = None,
    target_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards, or as many as ``target_bytes`` each need.

    ``dimensions`` names numeric expressions over ``docs``. A document's size is
    its text's UTF-8 bytes plus 8; null texts have none. Returns the id,
    ``size``, ``text_crc32`` (0 without text), ``shard`` (from 0) and ``slot``
    (its place in the shard, from 0 without gaps). Repeated rows each get a slot.
    """
    scratch = ScratchTables(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"d{k}" for k in range(len(dimensions))]
    rows = scratch.save(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("copy"),
            *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in zip(names, dimensions.values())],
        ),
        "rows",
    )
    edges = [F.min(n).alias(f"{n}_low") for n in names] + [F.max(n).alias(f"{n}_high") for n in names]
    seen = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows"), *edges).first()
    shards = shards or max(1, -(-seen["bytes"] // target_bytes))
    most = max(1.0, seen["bytes"] / shards * GROUP_SHARE)

    # fewer than shards / GROUP_SHARE groups can be above that share
    large = rows.groupBy("copy").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
    large = large.select("copy", F.ceil(F.col("bytes") / most).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0))
    rows = rows.join(F.broadcast(large), "copy", "left").withColumn("part", part).drop("parts")
    tie = F.shiftright(F.xxhash64("copy", "part"), 64 - TIE_BITS) + (1 << (TIE_BITS - 1))

    def key(name: str) -> Column:
        span = ((seen[f"{name}_high"] or 0) - (seen[f"{name}_low"] or 0)) or 1.0
        value = (F.min(name) - (seen[f"{name}_low"] or 0)) / span * ((1 << VALUE_BITS) - 1)
        return F.shiftleft(value.cast("long"), TIE_BITS).alias(name)

    points = rows.groupBy("copy", "part").agg(F.sum("size").alias("weight"), *map(key, names))
    points = scratch.save(points.select("copy", "part", "weight", *[(F.col(n) + tie).alias(n) for n in names]), "points")
    nodes = [Node(F.lit(True), 0, shards)]
    while any(n.shards > 1 for n in nodes):
        done = [n for n in nodes if n.shards == 1]
        nodes = done + _split(points, [n for n in nodes if n.shards > 1], names)
    placed = points.select("copy", "part", _of(nodes, lambda k, n: F.lit(n.first)).cast("int").alias("shard"))
    placed = scratch.save(rows.join(placed, ["copy", "part"]).select("id", "size", "text_crc32", "shard"), "placed")
    scratch.drop("rows", "points")

    runs = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(seen["rows"] // (shards * SLOT_ROWS) + 1))
    placed = placed.withColumn("run", runs)
    before = placed.groupBy("shard", "run").count()
    before = before.select("shard", "run", (F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32")) - 1
    return (
        placed.withColumn("place", place)
        .join(before, ["shard", "run"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
