"""Benchmark items that occur inside documents, by containment search over sized windows.

An item of 30 words in a document of 20,000 has a tiny Jaccard similarity with
it, so MinHash cannot compare the two as they are. Items are therefore parted by
size, and for each part documents are read in overlapping windows of matching
size: a window that holds an item shares at least a fifth of all shingles with
it. Items and windows meet where any of 64 MinHash values agrees; a window with
that much in common fails to do so less than once in a million times.

Windows are many and items few, so each task first asks a bitmap of the items'
values (2 MB, whatever their number) and passes on only what may match. Whether
a document really holds an item is then decided on both full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.wordhash import hash_words, mix, shingles, text_shingle_sets, utf8_bytes
from epiframe.sources.scratch import ScratchTables

HASHES = 64
BITMAP_BITS = 24
_MULTIPLIERS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)


def size_class(n: np.ndarray) -> np.ndarray:
    """The part of items with 2**k to 2**(k+1) - 1 shingles is k."""
    return np.frexp(n.astype(float))[1] - 1


def _keys(least: np.ndarray, j: int, part: int) -> np.ndarray:
    return mix(least + np.uint64(j * 64 + part + 1))


def window_keys(values: np.ndarray, rows: np.ndarray, parts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each hash and part: every window's MinHash key and its row.

    A part's windows are two neighbouring blocks of 2**(k+1) shingles each, so any item of the part fits in one.
    """
    counts = np.diff(rows)
    if not len(values):
        return
    blocks = {}
    for part in parts:
        size = 2 << part
        n = -(-counts // size)
        row = np.repeat(np.arange(len(counts)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        blocks[part] = (rows[row] + nth * size, row)
    for j in range(HASHES):
        hashed = values * _MULTIPLIERS[j]
        hashed ^= hashed >> np.uint64(32)
        for part, (starts, row) in blocks.items():
            least = np.minimum.reduceat(hashed, starts)
            joined = least.copy()
            joined[:-1] = np.where(row[1:] == row[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
            yield _keys(joined, j, part), row


def _item_keys(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = text_shingle_sets(batch.column("text"), shingle_words)
            counts = np.diff(rows)
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            part = size_class(counts[some])
            keys = []
            for j in range(HASHES):
                hashed = values * _MULTIPLIERS[j]
                hashed ^= hashed >> np.uint64(32)
                keys.append(mix(np.minimum.reduceat(hashed, rows[:-1][some]) + (j * 64 + part + 1).astype(np.uint64)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(keys, axis=1).reshape(-1).view(np.int64)), HASHES)
            sets = [pa.array(values[rows[i] : rows[i + 1]].view(np.int64)) for i in some]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(some)), pa.array(part, pa.int32()), lists.cast(pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))],
                ["item", "part", "keys", "shingles"],
            )

    return run


def _may_hold(shingle_words: int, parts: list[int], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, np.uint8)).view(bool)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                values, rows = shingles(*hash_words(*utf8_bytes(part.column("text"))), shingle_words)
                found = []
                for keys, row in window_keys(values, rows, parts):
                    hit = bits[keys >> np.uint64(64 - BITMAP_BITS)]
                    if hit.any():
                        found.append((keys[hit], row[hit]))
                if found:
                    keys, row = (np.concatenate(c) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(keys.view(np.int64))], ["id", "key"])

    return run


def _held_shingles(shingle_words: int):
    """Each text's set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = text_shingle_sets(batch.column("text"), shingle_words)
            lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "held"])

    return run


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``percent`` or more of the distinct word shingles.

    Returns (document id, item id, ``n_shared``, ``n_shingles`` of the item),
    each pair once. Items of fewer words than a shingle are only found in
    documents that are the same sequence of words; items without words, and rows
    without an id, never match. Of rows that repeat an id, the one that holds
    most counts.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "decontamination")
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), wanted.schema["item"].dataType.simpleString()
    known = scratch.save(
        wanted.mapInArrow(_item_keys(shingle_words), f"item {item_type}, part int, keys array<long>, shingles array<long>"), "items"
    )
    index = known.select("item", F.explode("keys").alias("key"))
    parts = sorted(r["part"] for r in known.select("part").distinct().collect())

    # at most 2 ** BITMAP_BITS / 64 words of 64 bits, however many items there are
    place = index.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).alias("place"))
    bit = F.expr("bit_or(shiftleft(1L, cast(63 - place % 64 AS int)))")
    words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(bit.alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), ">i8")
    for r in words.toLocalIterator():
        bitmap[r["word"]] = r["bits"]
    shared = spark.sparkContext.broadcast(bitmap.tobytes())

    hits = texts.mapInArrow(_may_hold(shingle_words, parts, shared), f"id {id_type}, key long")
    pairs = scratch.save(hits.join(index, "key").select("id", "item").distinct(), "pairs")
    held = texts.join(pairs.select("id").distinct(), "id", "left_semi")
    held = held.mapInArrow(_held_shingles(shingle_words), f"id {id_type}, held array<long>")
    n = F.size("shingles")
    return (
        pairs.join(known.select("item", "shingles"), "item")
        .join(held, "id")
        .select("id", "item", F.size(F.array_intersect("shingles", "held")).alias("n_shared"), n.alias("n_shingles"))
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col))
        .agg(F.max_by(F.struct("n_shared", "n_shingles"), F.col("n_shared") / F.col("n_shingles")).alias("found"))
        .select(id_col, item_id_col, "found.n_shared", "found.n_shingles")
    )
