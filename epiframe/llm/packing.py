"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut so that only their first piece is
shorter. Pieces are dealt at random to groups of a bounded size, and each group
is packed in one task: first every piece goes where it fits best, longest
first; then a local search empties the least filled sequences. It moves a
piece, or exchanges one for one or two for one, whenever that makes a fuller
sequence fuller still, which raises the sum of squared fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tokens import Encoder, read_vocabulary
from epiframe.sources.scratch import ScratchTables

#: Pieces packed together in one task. More save a fraction of one sequence per group.
GROUP_PIECES = 25_000
#: The search ends after so many sequences in a row that it cannot empty.
PATIENCE = 50


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin with room. Returns the indexes in each bin."""
    bins: list[list[int]] = []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fits := rooms >> n:
            room = n + (fits & -fits).bit_length() - 1
            bin_ = free[room].pop()
            if not free[room]:
                rooms &= ~(1 << room)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(i)
        if room > n:
            free[room - n].append(bin_)
            rooms |= 1 << (room - n)
    return bins


def _best_exchange(low: list[int], high: list[int], room: int, lengths: list[int]) -> tuple[int, tuple, tuple]:
    """What to take from ``low`` and give back from ``high`` so that ``high`` gains most, at most ``room``."""
    best = (0, (), ())
    gives = [((), 0), *(((y,), lengths[y]) for y in high)]
    pairs = [((y, z), lengths[y] + lengths[z]) for y, z in combinations(high, 2)]
    for x in low:
        for back, n in gives + pairs:
            if best[0] < lengths[x] - n <= room:
                best = (lengths[x] - n, (x,), back)
    for x, z in combinations(low, 2):
        for back, n in gives[1:]:
            if best[0] < lengths[x] + lengths[z] - n <= room:
                best = (lengths[x] + lengths[z] - n, (x, z), back)
    return best


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled bins into the room of the others for as long as that succeeds."""
    size = lengths.tolist()
    fill = {k: sum(size[i] for i in b) for k, b in enumerate(bins)}
    open_ = sorted((k for k in fill if fill[k] < capacity), key=lambda k: fill[k])
    failed = 0
    while len(open_) > 1 and failed < PATIENCE and sum(capacity - fill[k] for k in open_) >= capacity:
        low, moved = open_.pop(0), True
        while moved and bins[low]:
            moved = False
            for k in open_:
                if not bins[low]:
                    break
                if fill[k] == capacity or fill[k] < fill[low]:
                    continue
                gain, take, back = _best_exchange(bins[low], bins[k], capacity - fill[k], size)
                if gain:
                    bins[low] = [i for i in bins[low] if i not in take] + list(back)
                    bins[k] = [i for i in bins[k] if i not in back] + list(take)
                    fill[low], fill[k], moved = fill[low] - gain, fill[k] + gain, True
        failed = failed + 1 if bins[low] else 0
        open_ = [k for k in open_ if fill[k] < capacity]
    return [b for b in bins if b]


def _pieces(vocabulary, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column("id"), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : first if not start else start + capacity].tobytes()
                    rows.append((doc.as_py(), piece, start, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            types = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)][: 5 + with_ids]
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def _packed(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        starts = np.concatenate([np.concatenate([[0], np.cumsum(lengths[b])[:-1]]) for b in bins])
        out = rows.iloc[order].assign(offset=starts)
        return out.assign(sequence_id=(out.pop("packed_in").astype("int64") * 2**32) + sequence)

    return run


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document's token ids, each document ended by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id``, ``offset`` (its place in the
    sequence, without gaps) and, with ``with_ids``, ``ids`` in that byte order.
    Null and empty texts are one piece of one token. A row that repeats another
    is packed again. Only the two named columns are read.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "packing")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    pieces = scratch.save(texts.mapInArrow(_pieces(vocabulary, capacity, end_id, with_ids), columns), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    deal = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).cast("int")
    packed = (
        pieces.withColumn("packed_in", deal)
        .groupBy("packed_in")
        .applyInPandas(_packed(capacity), columns + ", offset long, sequence_id long")
    )
    return packed.withColumnRenamed("id", id_col)
