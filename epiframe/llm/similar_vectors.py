"""Embeddings that point the same way, by windows on sorted random projections.

One projection says little about two vectors, so a comparison asks for several
at once. Each of 32 tables deals vectors into cells by five coarse projections
and sorts each cell by a sixth; a vector is compared with those in a window
around its own place. Two vectors with a cosine of 0.95 meet in at least one
table all but about once in five thousand pairs, closer ones sooner. Their
cosine then decides, in double precision. A pair that meets in several tables is
counted in the first one only.

Equal vectors are one class with a size, so copies are never compared. Crowded
cells are split into tiles that different tasks compare. Tasks return counts and
just enough links to join components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.wordhash import mix
from epiframe.sources.scratch import ScratchTables

TABLES, COARSE = 32, 5
CELL_WIDTH = 1.2
WINDOW = 0.85
TILE_ROWS = 4_000
BLOCK_ROWS = 256
#: Cells are handed to tasks in batches of about so many rows.
BATCH_ROWS = 20_000


@lru_cache(maxsize=8)
def _directions(length: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(length)
    return random.normal(size=(length, TABLES, COARSE + 1)), random.random((TABLES, COARSE))


def _projected(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and table: its cell and its place in the cell's order."""
    directions, shifts = _directions(units.shape[1])
    values = np.tensordot(units, directions, axes=1)
    steps = np.floor(values[:, :, :COARSE] / CELL_WIDTH + shifts).astype(np.int64).view(np.uint64)
    cell = np.broadcast_to(np.arange(TABLES, dtype=np.uint64) + np.uint64(units.shape[1] << 8), steps.shape[:2])
    for j in range(COARSE):
        cell = mix(cell ^ steps[:, :, j])
    return cell.view(np.int64), values[:, :, COARSE]


def _units(vectors: pa.Array | pd.Series, length: int) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors]).reshape(-1, length)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, vectors = batch.column("key").to_numpy(), batch.column("vector").to_pylist()
        lengths = np.array([len(v) for v in vectors])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            cell, _ = _projected(_units([vectors[i] for i in rows], n))
            table = np.tile(np.arange(TABLES, dtype=np.int32), len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys[rows], TABLES)), pa.array(table), pa.array(cell.reshape(-1))], ["key", "nth", "cell"])


def _linked(table: int, units: np.ndarray, left: np.ndarray, right: np.ndarray, one_part: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell that are similar enough and did not meet in an earlier table."""
    place = units @ _directions(units.shape[1])[0][:, table, COARSE]
    left, right = (r[np.argsort(place[r], kind="stable")] for r in (left, right))
    order, met = place[right], None
    for k in range(0, len(left), BLOCK_ROWS):
        i = left[k : k + BLOCK_ROWS]
        low = np.searchsorted(order, place[i[0]] - WINDOW)
        high = np.searchsorted(order, place[i[-1]] + WINDOW, "right")
        a, b = np.nonzero(units[i] @ units[right[low:high]].T >= cosine)
        a, b = i[a], right[low:high][b]
        if one_part:
            a, b = a[a < b], b[a < b]
        if len(a):
            met = met or _projected(units)
            meet = (met[0][a] == met[0][b]) & (np.abs(met[1][a] - met[1][b]) <= WINDOW)
            new = meet[:, table] & (meet.argmax(axis=1) == table)
            yield a[new], b[new]


def _compared(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        table = int(rows["nth"].iloc[0])
        rows = rows.sort_values(["cell", "low", "high", "key"], ignore_index=True)
        key, size, vectors = rows["key"].to_numpy(), rows["size"].to_numpy(), rows["vector"].to_numpy()
        tile = rows[["cell", "low", "high"]].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], (tile[1:] != tile[:-1]).any(axis=1), [True]]))
        own = rows["part"].to_numpy() == tile[:, 1]
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start, stop in zip(edges[:-1], edges[1:]):
            one_part = tile[start, 1] == tile[start, 2]
            left, right = np.flatnonzero(own[start:stop]), np.flatnonzero(~own[start:stop])
            units = _units(vectors[start:stop], len(vectors[start]))
            for a, b in _linked(table, units, left, left if one_part else right, one_part, cosine):
                for x, y in ((a, b), (b, a)):
                    links[start:stop] += np.bincount(x, size[start + y], stop - start).astype(np.int64)
                near = root[start:stop] - start
                while len(a):
                    apart = near[a] != near[b]
                    a, b = a[apart], b[apart]
                    to = np.arange(stop - start)
                    np.minimum.at(to, np.maximum(near[a], near[b]), np.minimum(near[a], near[b]))
                    while (to[to] != to).any():
                        to = to[to]
                    near = to[near]
                root[start:stop] = near + start
        some = links > 0
        return pd.DataFrame({"key": key[some], "links": links[some], "other": key[root[some]]})

    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Returns for each row its id, ``n_links`` (other rows linked with it),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is its own id). Vectors that are null, zero, or hold a
    null or non-finite component link with nothing, nor do rows without an id.
    Vectors of different lengths are never compared. Repeated rows are linked with
    each other. Ids should name one vector each: different vectors with the same id
    count as one in each other's groups and links. An empty table gives no rows.
    """
    scratch = ScratchTables(vectors.sparkSession, "similar-vectors")
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(finite & F.col(id_col).isNotNull(), F.transform(v, lambda x: x + 0.0)).alias("vector"))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("key"), F.count("*").alias("size"))
    classes = scratch.save(classes.select("key", "size", "vector"), "classes")
    cells = scratch.save(classes.select("key", "vector").mapInArrow(_cells, "key long, nth int, cell long"), "cells")
    crowd = cells.groupBy("nth", "cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    dealt = cells.join(crowd, ["nth", "cell"]).withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
    tiles = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "nth", "cell", "key", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")
    )
    batches = F.lit(classes.count() // BATCH_ROWS + 1)
    tiles = tiles.withColumn("batch", F.pmod(F.xxhash64("cell", "low", "high"), batches))
    found = tiles.join(classes, "key").groupBy("nth", "batch").applyInPandas(_compared(cosine), "key long, links long, other long")
    found = scratch.save(found, "found")
    component = connected_components(found.select(F.col("key").alias("a"), F.col("other").alias("b")), scratch)
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = (
        classes.join(links, "key", "left")
        .join(component.withColumnRenamed("node", "key"), "key", "left")
        .select("vector", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    )
    own = F.coalesce("component_id", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")
    )
