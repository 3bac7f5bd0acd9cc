"""Ranked search for texts in documents, by posting lists in blocks of similar documents.

The documents are dealt out in shards. For a set of queries, each shard holds its
documents' score contributions by term, and a posting list for each query term:

* A list is clustered around some of its documents, each document joining the one
  it shares most score with. A block stores for each term the maximum over its
  documents, so the sum over a query's terms is a bound no document in it exceeds.
* A query first drops lists whose maxima together stay below its tenth best score
  so far, then blocks whose bound does. All other documents are scored in full.

Only what provably cannot rank is skipped, so results are exact. Every task keeps
its best documents for each query, and Spark ranks those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.wordhash import TERMS, distinct_sets, hash_words, utf8_bytes
from epiframe.operators import top_k_per_group
from epiframe.sources.scratch import ScratchTables

#: Queries searched in one pass over the documents.
QUERY_BLOCK = 2_000
#: A shard has as many documents as fit a table of so many cells, one for each query term.
SHARD_CELLS = 6_000_000
BATCH_ROWS = 500
BLOCK_DOCS = 16


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, rows = distinct_sets(*hash_words(*utf8_bytes(batch.column("text")), TERMS))
        lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(terms.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "terms"])


def _occurrences(vocabulary):
    """Each document's number of terms, and how often it holds each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(low, BATCH_ROWS)
                hashes, rows = hash_words(*utf8_bytes(part.column("text")), TERMS)
                row = np.repeat(np.arange(len(part)), np.diff(rows))
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                pairs, tf = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
                terms, counts = (
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (pairs % len(known), tf)
                )
                found = pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(rows)), terms, counts], ["id", "n", "terms", "tf"])
                yield found.filter(pa.array(np.diff(rows) > 0))

    return run


def _document_counts(size: int):
    """In how many of a task's documents each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], ["term", "df"])

    return run


class Shard:
    """Some documents' score contributions by term (a row for each term), with posting lists in blocks."""

    def __init__(self, ids: np.ndarray, scores: np.ndarray, related: list[np.ndarray]):
        self.ids, self.scores, self._related, self._lists = ids, scores, related, {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by block, where each block starts, and the blocks' maxima for each related term."""
        if term not in self._lists:
            docs = np.flatnonzero(self.scores[term])
            vectors = self.scores[np.ix_(self._related[term], docs)]
            nearest = (vectors.T @ vectors[:, ::BLOCK_DOCS]).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self._lists[term] = docs[order], starts, np.maximum.reduceat(vectors[:, order], starts, axis=1)
        return self._lists[term]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that could still enter it."""
        scores = self.scores[terms]
        highest = scores.max(axis=1)
        order = np.argsort(highest)
        reach = np.cumsum(highest[order])
        seen = np.zeros(len(self.ids), bool)
        for k in range(len(terms) - 1, -1, -1):
            if reach[k] < best.least:
                break
            docs, starts, maxima = self.blocks(terms[order[k]])
            bounds = maxima[np.searchsorted(self._related[terms[order[k]]], terms)].sum(axis=0)
            docs = docs[np.repeat(bounds >= best.least, np.diff(starts, append=len(docs)))]
            docs = docs[~seen[docs]]
            seen[docs] = True
            best.offer(scores[:, docs].sum(axis=0), self.ids[docs])


class Best:
    """The ``k`` highest scores so far, equal ones by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0), np.zeros(0, np.int64), 1.0

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


def _best_documents(search, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, length = search.value
        related = [[] for _ in weights]
        for terms in queries:
            for t in terms:
                related[t].append(terms)
        related = [np.unique(np.concatenate(r)) for r in related]
        best = [Best(k) for _ in queries]
        step = max(1, SHARD_CELLS // len(weights))
        for batch in batches:
            for low in range(0, len(batch), step):
                part = batch.slice(low, step)
                sizes = part.column("terms").value_lengths().to_numpy()
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
                share = 100 - 90 + 90 * part.column("n").to_numpy() * n_docs // length
                scores = np.zeros((len(weights), len(part)))
                scores[term, np.repeat(np.arange(len(part)), sizes)] = weights[term] * (
                    1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(share, sizes))
                )
                shard = Shard(part.column("id").to_numpy(), scores, related)
                for terms, found in zip(queries, best):
                    shard.search(terms, found)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([getattr(b, c) for b in best]).astype(np.int64) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return run


def _search_block(docs: DataFrame, queries: list, k: int, scratch: ScratchTables, name: str) -> DataFrame | None:
    context = docs.sparkSession.sparkContext
    queries = [(q["id"], np.array(q["terms"], np.int64).view(np.uint64)) for q in queries if q["terms"]]
    if not queries:
        return None
    vocabulary = np.unique(np.concatenate([terms for _, terms in queries]))
    schema = "id long, n long, terms array<int>, tf array<int>"
    held = scratch.save(docs.mapInArrow(_occurrences(context.broadcast(vocabulary)), schema), name)
    total = held.agg(F.count("*").alias("docs"), F.sum("n").alias("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in held.mapInArrow(_document_counts(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * r["df"] + 1)))
    search = context.broadcast(([np.searchsorted(vocabulary, terms) for _, terms in queries], weights, total["docs"], total["length"]))
    found = held.where("id IS NOT NULL").mapInArrow(_best_documents(search, k), "query long, id long, score long")
    ranked = top_k_per_group(found, ["query"], [F.desc("score"), F.asc("id")], k)
    names = docs.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], "query long, item long")
    return ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id"
) -> DataFrame:
    """The ``k`` documents that match each query text best, as (``query_id``, ``rank``, ``id_col``, ``score``).

    Terms are runs of letters, digits and non-ASCII characters, ``A-Z`` like
    ``a-z``. A document's score sums over the query's distinct terms: a rare term
    counts more, as does one that occurs often in a short document. All arithmetic
    is in whole numbers, so equal documents get equal scores; they rank by
    ascending id. Documents that share no term with a query are not ranked for it,
    and a query without terms has no rows. Null texts have no terms. Documents without an
    id count in the statistics but are not returned; repeated rows are documents of
    their own. Queries with an equal id and text are one. Ids are whole numbers.
    """
    scratch = ScratchTables(docs.sparkSession, "text-search")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_query_terms, "id long, terms array<long>")
    asked = scratch.save(asked.distinct(), "queries")
    parts = max(1, -(-asked.count() // QUERY_BLOCK))
    found = docs.sparkSession.createDataFrame([], "item long, rank int, id long, score long")
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("id", "terms"), F.lit(parts)) == part).collect()
        block = _search_block(texts, rows, k, scratch, f"held-{part}")
        found = found if block is None else found.unionByName(block)
    return found.toDF(query_id, "rank", id_col, "score")
