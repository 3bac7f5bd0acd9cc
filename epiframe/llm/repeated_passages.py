"""Removes passages that an earlier document already holds, found by a count-min sketch of word windows.

A window is ``size`` neighbouring words of one document. Nearly all windows of a
corpus occur once, so they are counted roughly first and grouped exactly only
where they may repeat:

1. A window's cell in the sketch is named by the least of the half-size word runs
   within it. Equal windows have equal cells, so a cell counts each of its
   windows at least as often as it occurs. Neighbouring windows mostly share a
   cell: one row for such a stretch of windows counts them all, some 13 for
   windows of 50 words.
2. Spark sums the partitions' sketches cell by cell. The sketch is kept as rows,
   so its width grows with the corpus and no task or driver holds all of it.
3. Only stretches in cells counted twice or more go on; a window that repeats is
   always among them. Stretches with equal words form a class, whose first
   document keeps them and all others lose them.
4. Where a cell holds different classes, they may still share single windows.
   Those of each class's first document are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.wordhash import CASED_WORDS, RunHashes, hash_words, utf8_bytes
from epiframe.sources.scratch import ScratchTables

BATCH_ROWS = 500


def least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each value and the ``n - 1`` after it, where there are so many."""
    width = 1
    while width * 2 <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if width < n else values


def window_stretches(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share a cell: their text's row, cell, content hash, first window and number of windows."""
    if len(words) < size:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    hashes = RunHashes(words)
    half = size // 2
    at = np.arange(len(words) - half + 1)
    cells = least_of_next(hashes(at, at + half), size - half + 1)
    at = at[: len(cells)]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(cells)]
    inside = at + size <= rows[row + 1]
    joined = inside[1:] & inside[:-1] & (cells[1:] == cells[:-1]) & (row[1:] == row[:-1])
    first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
    return row[first], cells[first], hashes(first, last + size), first - rows[row[first]], last - first + 1


def _stretches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(low, BATCH_ROWS)
                words, rows = hash_words(*utf8_bytes(part.column("text")), CASED_WORDS)
                row, cell, content, start, n = window_stretches(words, rows, size)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(row), part.column("row").take(row), pa.array(cell.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(start, pa.int32()), pa.array(n, pa.int32())],
                    ["id", "row", "cell", "content", "start", "n"],
                )

    return run


def _windows(size: int):
    """Each window of the stretches named in ``open``, by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(low, BATCH_ROWS)
                words, rows = hash_words(*utf8_bytes(part.column("text")), CASED_WORDS)
                stretches = part.column("open")
                row = np.repeat(np.arange(len(part)), stretches.value_lengths().to_numpy())
                first, n = (stretches.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                row = np.repeat(row, n)
                hashes = RunHashes(words)(rows[row] + start, rows[row] + start + size)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(row), part.column("row").take(row), pa.array(hashes.view(np.int64)), pa.array(start, pa.int32())],
                    ["id", "row", "window", "start"],
                )

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, repeats in zip(batch.column("text"), batch.column("repeats")):
            words = (text.as_py() or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            if repeats.is_valid:
                np.add.at(change, repeats.values.field("start").to_numpy(), 1)
                np.add.at(change, repeats.values.field("stop").to_numpy(), -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k])
            found.append((len(words), len(words) - int(keep.sum()), kept))
        counts, removed, texts = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """Each document without the words of windows that a document with a smaller id also holds.

    Returns for each row of ``docs`` its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space. Windows are judged on
    the texts as given. Words are compared unchanged; a text of under ``size``
    words loses none, and a null text has none. Rows that share an id never take
    words from each other, and rows without an id neither lose nor take any.
    Only the two named columns are read.
    """
    scratch = ScratchTables(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    kind = texts.schema["id"].dataType.simpleString()
    counted = texts.where("id IS NOT NULL").mapInArrow(
        _stretches(size), f"id {kind}, row long, cell long, content long, start int, n int"
    )
    stretches = scratch.save(counted, "stretches")
    sketch = stretches.groupBy("cell").count()
    repeated = scratch.save(stretches.join(sketch.where("count > 1"), "cell", "left_semi"), "repeated")
    scratch.drop("stretches")

    classes = repeated.groupBy("cell", "content").agg(F.min("id").alias("first"))
    mixed = classes.groupBy("cell").count().where("count > 1").select("cell", F.lit(True).alias("mixed"))
    judged = scratch.save(
        repeated.join(classes.join(mixed, "cell", "left"), ["cell", "content"]).where("id > first OR mixed"), "judged"
    )
    scratch.drop("repeated")
    whole = judged.where("id > first").select("row", "start", (F.col("start") + F.col("n") - 1 + size).alias("stop"))
    unsure = judged.where("id = first").groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("open"))
    windows = scratch.save(
        texts.join(unsure, "row").mapInArrow(_windows(size), f"id {kind}, row long, window long, start int"), "windows"
    )
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = windows.join(firsts, "window").where("id > first").select("row", "start", (F.col("start") + size).alias("stop"))
    repeats = whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    kept = texts.join(repeats, "row", "left").mapInArrow(_kept, f"id {kind}, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)
