"""Near-duplicate documents by compressed MinHash registers.

1. Each text becomes its set of word shingles and a HyperMinHash sketch: the
   set's hashes fall into 128 buckets, and a bucket stores its smallest hash as
   a count of leading zeros and ten mantissa bits, two bytes together.
2. Texts with equal sets form one class at once, so copies cost nothing later.
3. Runs of four registers (32 bands) key the classes. Two sets with a
   similarity of 0.8 share no band about once in 10 million pairs. Registers of
   small sets that stay empty borrow from filled ones for this.
4. Each band's classes are compared with one leader, not with each other. The
   registers' similarity, corrected for chance collisions, drops hopeless pairs;
   the full shingle sets decide on the rest.
5. Links join classes into components. Many texts can share bands only because
   they quote the same passage, and comparing all those would take forever. So
   where a band still holds different components, its classes are compared only
   if they also share one of their rarest shingles. Sets with a similarity of
   0.8 always do when a fifth of each set is looked at, so no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.wordhash import mix, text_shingle_sets
from epiframe.sources.scratch import ScratchTables

REGISTERS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 4
EMPTY = np.uint16(0xFFFF)
#: Registers that may fall short of the threshold by so many standard errors still go to the exact check.
SCREEN_ERRORS = 6.0
#: A set's bit map has one bit for each value of its shingles modulo the map's size. It tells small sets apart.
MAP_WORDS = 4
MAP = [f"m{k}" for k in range(MAP_WORDS)]
#: The lowest four bits of each register, which tell sets of any size apart.
SIGNATURE_BITS = 4
SIGNATURE = [f"s{k}" for k in range(REGISTERS * SIGNATURE_BITS // 64)]


def registers_of(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row of ``REGISTERS`` for each ascending set of hashes."""
    out = np.full((len(rows) - 1, REGISTERS), EMPTY)
    if not len(values):
        return out
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    bucket = (values >> np.uint64(57)).astype(np.int64)
    slot = row * REGISTERS + bucket
    first = np.concatenate([[True], slot[1:] != slot[:-1]])
    low = ((values[first] >> np.uint64(5)) & np.uint64((1 << 52) - 1)).astype(np.int64)
    exponent = np.frexp(low.astype(np.float64))[1].astype(np.int64)
    mantissa = np.where(
        exponent > MANTISSA_BITS,
        low >> np.maximum(exponent - 1 - MANTISSA_BITS, 0),
        low << np.maximum(MANTISSA_BITS + 1 - exponent, 0),
    ) & ((1 << MANTISSA_BITS) - 1)
    out.reshape(-1)[slot[first]] = ((52 - exponent) << MANTISSA_BITS | mantissa).astype(np.uint16)
    return out


def filled(registers: np.ndarray) -> np.ndarray:
    """Registers with each empty one replaced by a filled one that the bucket's own hash sequence picks."""
    out, tries = registers.copy(), 0
    row, at = np.nonzero((registers == EMPTY) & (registers != EMPTY).any(axis=1)[:, None])
    while len(row):
        tries += 1
        pick = mix(at.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(tries)) % np.uint64(REGISTERS)
        found = registers[row, pick.astype(np.int64)]
        out[row, at] = found
        row, at = row[found == EMPTY], at[found == EMPTY]
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row."""
    packed = filled(registers).reshape(len(registers), -1, BAND_REGISTERS).astype(np.uint64)
    key = packed[:, :, 0]
    for j in range(1, BAND_REGISTERS):
        key = key << np.uint64(16) | packed[:, :, j]
    return mix(mix(key) + np.arange(key.shape[1], dtype=np.uint64))


def estimated_similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity by registers without the matches expected by chance, and the number of registers used."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    ratio = np.maximum(n, m) / np.maximum(np.minimum(n, m), 1)
    chance = 0.169919487159739 * used * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(same - chance, 0) / np.maximum(used, 1), used


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = text_shingle_sets(batch.column("text"), shingle_words)
            registers = registers_of(values, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(rows)), _set_keys(values, rows), _binary(registers)],
                ["id", "n_shingles", "key", "registers"],
            )

    return run


def _set_keys(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A 64-bit digest of each set; null for empty sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    keys = mix(sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)
    return pa.array(keys, mask=np.diff(rows) == 0)


def _binary(registers: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(registers)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1] * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_registers(batch.column("registers")))
        ids = np.repeat(batch.column("key").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(ids)], ["band", "key"])


def _screen(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, used = estimated_similarity(
                *(_registers(batch.column(c)) for c in ("ra", "rb")), *(batch.column(c).to_numpy() for c in ("na", "nb"))
            )
            error = np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
            yield batch.select(["a", "b"]).filter(pa.array(near >= threshold - SCREEN_ERRORS * error))

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = text_shingle_sets(batch.column("text"), shingle_words)
            lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([_set_keys(values, rows), lists], ["key", "shingles"])

    return run


def _maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column("shingles")).to_numpy().astype(np.int64)
        bits = np.zeros((len(batch), 64 * MAP_WORDS), bool)
        values = batch.column("shingles").flatten().to_numpy().view(np.uint64)
        bits[np.repeat(np.arange(len(batch)), sizes), values % np.uint64(bits.shape[1])] = True
        ends = np.concatenate([[0], np.cumsum(sizes)])
        low = registers_of(values, ends).astype(np.uint8) & ((1 << SIGNATURE_BITS) - 1)
        words = np.packbits(bits, axis=1).view(np.int64)
        signature = (low[:, ::2] << SIGNATURE_BITS | low[:, 1::2]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(sizes), *map(pa.array, words.T), *map(pa.array, signature.T)], ["key", "n", *MAP, *SIGNATURE]
        )


def _shingle_sets(keys: DataFrame, classes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the classes in ``keys``."""
    ids = keys.join(classes.select("key", F.col("first_id").alias("id")), "key").select("id").distinct()
    sets = texts.join(ids, "id", "left_semi").mapInArrow(_sets(words), "key long, shingles array<long>")
    return sets.join(keys, "key", "left_semi").dropDuplicates(["key"])


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: class keys) that their sizes and registers do not rule out."""
    sketch = classes.select("key", "n_shingles", "registers")
    close = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    both = pairs.join(sketch.toDF("a", "na", "ra"), "a").join(sketch.toDF("b", "nb", "rb"), "b")
    return both.where(close).mapInArrow(_screen(percent / 100), "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.toDF("a", "sa"), "a")
        .join(sets.toDF("b", "sb"), "b")
        .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent)
        .select("a", "b")
    )


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs of a class and the leader of one of its bands.

    A band is led by the class that shares bands with most others: the text that
    many were copied from resembles its copies more than they do each other.
    """
    shared = members.groupBy("key").agg(F.sum("size").alias("shared"))
    leaders = members.join(shared, "key").groupBy("band").agg(F.max(F.struct("shared", "key")).alias("leader"))
    return (
        members.join(leaders.select("band", F.col("leader.key").alias("leader")), "band")
        .where("key != leader")
        .select(F.col("key").alias("a"), F.col("leader").alias("b"))
        .distinct()
    )


def _with_component(members: DataFrame, component: DataFrame) -> DataFrame:
    joined = members.join(component.toDF("key", "of"), "key", "left")
    return joined.withColumn("component", F.coalesce("of", "key")).drop("of")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set of which a similar enough set must have one, with their places among its shingles, rarest first.

    These are as many as may be missing without the sets falling below ``percent``, and one more.
    """
    held = sets.select("key", F.explode("shingles").alias("band"))
    often = held.groupBy("band").agg(F.count("*").alias("often"))
    ordered = held.join(often, "band").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("often", "band"))).alias("held"))
    n = F.size("held")
    first = F.slice("held", F.lit(1), n - F.ceil(n * percent / 100).cast("int") + 1)
    return ordered.select("key", F.posexplode(first).alias("at", "s")).select("s.band", "s.often", "at", "key")


def _one_of_equal_lists(members: DataFrame) -> DataFrame:
    """``members`` without bands of a single class and those whose classes a rarer band has too."""
    lists = members.groupBy("band", "often").agg(F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("s"))
    kept = lists.where("n > 1").groupBy("n", "s").agg(F.min(F.struct("often", "band"))["band"].alias("band"))
    return members.join(kept, "band", "left_semi").drop("often")


def _between_components(members: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a band but no component, and may be similar enough by what ``maps`` tells.

    In each band the largest component's classes are paired with the others',
    and the others' among themselves. Where two sets' maps differ in d bits, the
    sets differ in d shingles at least. Where they differ in a share x of their
    registers, these differ in 2x of their four lowest bits on average. And where
    the first shingle that two sets share comes late in their common order
    (``at``), too few are left for them to share. Each rules pairs out as they meet.
    """
    sizes = members.groupBy("band", "component").count()
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("comps"))
    members = members.join(largest.where("comps > 1"), "band").join(maps, "key")
    others = members.where("component != largest").drop("largest", "comps")
    others = others.select("band", *[F.col(c).alias(f"o_{c}") for c in others.columns if c != "band"])
    both = F.col("n") + F.col("o_n")

    def differ(columns: list[str]) -> Column:
        return sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"o_{m}"))) for m in columns), F.lit(0))

    apart = 1 - percent / 100
    bits = SIGNATURE_BITS / 2
    error = math.sqrt(REGISTERS * apart * (bits * bits + bits / 2 - apart * bits * bits))
    close = (
        (F.least("n", "o_n") * 100 >= F.greatest("n", "o_n") * percent)
        & (F.least(F.col("n") - F.col("at"), F.col("o_n") - F.col("o_at")) * (100 + percent) >= both * percent)
        & ((both - differ(MAP)) * (100 + percent) >= both * 2 * percent)
        & (differ(SIGNATURE) <= REGISTERS * apart * bits + SCREEN_ERRORS * error)
    )
    new = (F.col("o_component") != F.col("component")) & ((F.col("component") == F.col("largest")) | (F.col("o_key") > F.col("key")))
    return (
        others.join(members, "band")
        .where(new & close)
        .select(F.greatest("o_key", "key").alias("a"), F.least("o_key", "key").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each row of ``docs`` its id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is its own id). Only the two named columns are read.
    Null, empty and blank texts have no shingles and link with nothing, as do
    rows without an id, which are kept. Rows that repeat an id each get a row.
    """
    scratch = ScratchTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, key long, registers binary"
    sketches = scratch.save(texts.mapInArrow(_sketches(shingle_words), schema), "sketches")
    classes = scratch.save(
        sketches.where("key IS NOT NULL AND id IS NOT NULL")
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("registers").alias("registers")),
        "classes",
    )
    bands = classes.select("key", "registers").mapInArrow(_bands, "band long, key long").distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.save(bands.join(shared, "band"), "members")
    pairs = _with_leaders(members)
    likely = scratch.save(_likely(pairs, classes, percent), "likely")
    keys = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = scratch.save(_shingle_sets(keys, classes, texts, shingle_words), "sets")
    links = scratch.save(_confirmed(likely, sets, percent), "links")
    scratch.drop("likely", "sets")
    component = connected_components(links, scratch, "first")

    mixed = _with_component(members, component).groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    keys = members.join(mixed.where("low < high"), "band").select("key").distinct()
    sets = scratch.save(_shingle_sets(keys, classes, texts, shingle_words), "mixed-sets")
    scratch.drop("members")
    rare = scratch.save(_rarest(sets, percent), "rare")
    rare = _one_of_equal_lists(rare)
    maps = sets.mapInArrow(_maps, ", ".join(f"{c} long" for c in ("key", "n", *MAP, *SIGNATURE)))
    pairs = _between_components(_with_component(rare, component), maps, percent)
    links = links.unionByName(_confirmed(_likely(pairs, classes, percent), sets, percent))
    component = connected_components(links, scratch, "all")
    scratch.drop("mixed-sets", "rare")
    grouped = classes.join(component.toDF("key", "component"), "key", "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("key", "component_id")
    own = F.coalesce(F.when(F.col("id").isNotNull(), F.col("component_id")), F.col("id"))
    return (
        sketches.drop("registers")
        .join(found, "key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"))
    )
