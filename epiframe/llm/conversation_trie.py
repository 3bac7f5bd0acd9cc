"""The prefix tree of conversations: which opening turns are shared, and by how many.

A language model can keep its state after a shared opening, so the tree tells
what such a cache would save. It is built from sorted conversations:

1. Every prefix of a conversation gets a hash, and equal conversations form one
   group with the digest of its members' ids.
2. The groups are sorted by their prefixes and dealt out in ranges. Neighbours
   are linked by the length of their common prefix (LCP). Taking these links
   from the longest down, union-find joins the groups below each node; every
   merge is a place where conversations part.
3. Nodes on a range's edges may continue in the next range. They are contracted
   to sums over what is complete below them, and Spark merges the ranges' sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiframe.llm.wordhash import RunHashes
from epiframe.sources.scratch import ScratchTables

ROOT = 0


def gather_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from rows of (conversation, turn, role, text), with its turns in order.

    Turns without a number come first; ties go by role and text. Null roles and texts become empty.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = F.array_sort(F.collect_list(F.struct("turn", *said)))
    turn = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(turn.alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each prefix of each conversation, the last of which names the whole."""
    for batch in batches:
        turns = batch.column("turns")
        sizes = turns.value_lengths().to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        hashes = turns.flatten().to_numpy().view(np.uint64)
        path = RunHashes(hashes)(np.repeat(ends[:-1], sizes), np.arange(1, len(hashes) + 1)).view(np.int64)
        end = np.where(sizes > 0, np.append(path, ROOT)[ends[1:] - 1], ROOT)
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(path))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(end), lists, batch.column("words")], ["id", "end", "path", "words"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, smallest id and digest of each group, from ids sorted by group. Only the digest's state is kept."""
    end, n, first, digest = None, 0, None, None

    def group() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"end": [end], "n": [n], "first": [first], "ends": [digest.hexdigest()]})

    for batch in batches:
        ends = batch.column("end").to_numpy()
        ids = batch.column("id").to_pylist()
        cuts = [0, *(np.flatnonzero(ends[1:] != ends[:-1]) + 1).tolist(), len(ends)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            text = ",".join(map(str, ids[low:high]))
            if ends[low] == end:
                n += high - low
                digest.update(f",{text}".encode())
                continue
            if digest:
                yield group()
            end, n, first, digest = int(ends[low]), high - low, ids[low], hashlib.sha256(text.encode())
    if digest:
        yield group()


class _Forest:
    """Prefix nodes of one range of sorted conversations."""

    def __init__(self, paths: list[np.ndarray], words: list[np.ndarray], groups: list[tuple]):
        self.paths, self.words = paths, words
        self.edge = {ROOT, *paths[0].tolist(), *paths[-1].tolist()}
        self.over = list(range(len(paths)))
        #: For each union's representative, its topmost node so far: depth, then members, first id, digest, children, leaves, saved.
        self.top = [[len(p), n, first, ends, 0, 0, 0] for p, (n, first, ends) in zip(paths, groups)]
        self.closed, self.open = [], []

    def find(self, i: int) -> int:
        while self.over[i] != i:
            self.over[i] = i = self.over[self.over[i]]
        return i

    def climb(self, i: int, depth: int) -> None:
        """Finish the nodes of union ``i`` below ``depth``, and go on with the one there."""
        path, words, top = self.paths[i], self.words[i], self.top[i]
        while top[0] > depth:
            at, n, first, ends, children, leaves, saved = top
            node, parent = int(path[at - 1]), int(path[at - 2]) if at > 1 else ROOT
            if node in self.edge:
                self.open.append((node, at, parent, first, n, children, leaves, saved, ends, int(words[at - 1]), path[:at]))
                top[:] = at - 1, n, first, None, 0, 0, 0
            else:
                leaves, saved = leaves or 1, saved + (n - 1) * int(words[at - 1])
                self.closed.append((node, at, parent, first, n, children, leaves, saved, ends))
                top[:] = at - 1, n, first, None, 1, leaves, saved

    def build(self) -> None:
        shared = []
        for a, b in zip(self.paths[:-1], self.paths[1:]):
            m = min(len(a), len(b))
            differ = np.flatnonzero(a[:m] != b[:m])
            shared.append(int(differ[0]) if len(differ) else m)
        for k in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            a, b = self.find(k), self.find(k + 1)
            self.climb(a, shared[k])
            self.climb(b, shared[k])
            x, y = self.top[a], self.top[b]
            self.over[b] = a
            self.top[a] = [x[0], x[1] + y[1], min(x[2], y[2]), x[3] or y[3], x[4] + y[4], x[5] + y[5], x[6] + y[6]]
        last = self.find(0)
        self.climb(last, 0)
        _, n, first, ends, children, leaves, saved = self.top[last]
        self.open.append((ROOT, 0, None, first, n, children, leaves, saved, ends, 0, np.zeros(0, np.int64)))


def _forest(kind: pa.DataType):
    node = [("node", pa.int64()), ("depth", pa.int64()), ("parent", pa.int64()), ("first", kind), ("n", pa.int64()), ("children", pa.int64()),
            ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())]
    schema = pa.schema([*node, ("words", pa.int64()), ("above", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, words, groups = [], [], []
        for batch in batches:
            paths += [p.values.to_numpy() for p in batch.column("path")]
            words += [w.values.to_numpy() for w in batch.column("words")]
            groups += zip(*(batch.column(c).to_pylist() for c in ("n", "first", "ends")))
        if not paths:
            return
        forest = _Forest(paths, words, groups)
        forest.build()
        rows = [(*r, None, None) for r in forest.closed] + [(*r[:-1], [ROOT, *r[-1].tolist()] if r[0] != ROOT else [ROOT]) for r in forest.open]
        for low in range(0, len(rows), 10_000):
            columns = zip(*rows[low : low + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def _merge_edges(nodes: DataFrame) -> DataFrame:
    """The nodes that several ranges may share, with their sums over the ranges and over each other."""
    known = F.first(F.struct("depth", "parent", "words", "above"))
    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    merged = nodes.groupBy("node").agg(known.alias("k"), F.min("first").alias("first"), F.max("ends").alias("ends"), *sums).select("*", "k.*").drop("k")
    below = merged.groupBy("parent").agg(F.count("*").alias("more")).select(F.col("parent").alias("node"), "more")
    merged = merged.join(below, "node", "left").withColumn("children", F.col("children") + F.coalesce("more", F.lit(0)))
    own = merged.select(
        F.explode("above").alias("node"),
        (F.col("leaves") + (F.col("children") == 0).cast("long")).alias("leaves"),
        (F.col("saved") + (F.col("n") - 1) * F.col("words")).alias("saved"),
    )
    subtree = own.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return merged.drop("leaves", "saved", "more", "words", "above").join(subtree, "node")


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Every distinct opening of the conversations, from the empty one (depth 0) to whole conversations.

    ``turns_col`` holds a conversation's turns in order, as an array of (role,
    text); ``gather_turns`` makes it from single turns. Returns one row per node:
    its smallest member's id, ``depth`` in turns, ``parent_<id>`` (the smallest
    member of its parent, null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of its subtree), ``saved_tokens`` (over its
    subtree, the words of each node's last text times its members less one) and
    ``ends_sha256`` (of the ids of members that end there, ascending and joined by
    commas). Null turns count as none, null roles and texts as empty. Rows without
    an id are left out, each repeated row counts, and an empty table has no nodes.
    A conversation's prefix hashes must fit in a task's memory.
    """
    scratch = ScratchTables(conversations.sparkSession, "prefix-tree")
    said = F.coalesce(turns_col, F.array())
    turn = F.transform(said, lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    words = F.transform(said, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")))
    told = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), turn.alias("turns"), words.alias("words"))
    kind = told.schema["id"].dataType.simpleString()
    told = scratch.save(told.mapInArrow(_paths, f"id {kind}, end long, path array<long>, words array<int>"), "paths")
    members = told.select("end", "id").repartition("end").sortWithinPartitions("end", "id")
    members = members.mapInArrow(_members, f"end long, n long, first {kind}, ends string")
    groups = told.groupBy("end").agg(F.first(F.struct("path", "words")).alias("p")).select("end", "p.*").join(members, "end")
    groups = scratch.save(groups, "groups").repartitionByRange("path").sortWithinPartitions("path")
    schema = f"node long, depth long, parent long, first {kind}, n long, children long, leaves long, saved long, ends string, words long, above array<long>"
    nodes = scratch.save(groups.mapInArrow(_forest(to_arrow_type(told.schema["id"].dataType)), schema), "nodes")
    edges = scratch.save(_merge_edges(nodes.where("above IS NOT NULL")), "edges")
    every = nodes.where("above IS NULL").drop("words", "above").unionByName(edges)
    parents = every.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    return every.join(parents, "parent", "left").select(
        F.col("first").alias(id_col), "depth", F.col("parent_first").alias(f"parent_{id_col}"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
