"""Log-probabilities of texts by gated mixing of hashed contexts.

A word is predicted from its text's context (such as its language), from the
word before it and from the two words before it. Each prediction is the share
that the word has among all words that followed there in the training texts.
Gates, chosen by how much is known of the words before, say how far to trust
each prediction; their weights are learned from all training words. A word that
no training text holds is spelled byte by byte, by what follows in rare words.

The texts are dealt into parts of bounded size. A part asks for the counts of
its own words and runs of words only. These are hashed into ranges, as many as
there are parts; one task adds up a range over all parts and answers each of
them. So every count covers all training texts, and no task holds them all.

A text's end counts as an empty word, which also stands before its first one.
A training text is scored as if each of its words had not been counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiframe.llm.wordhash import hash_words, mix, utf8_bytes, word_starts
from epiframe.sources.scratch import ScratchTables

#: About how many bytes of text one task scores.
GROUP_BYTES = 5 << 20
SMOOTHING = 0.1
#: Weight of a word's share in all texts against that in its text's context.
OVERALL = 0.1
#: Slots for hashed runs of words, for each part of the texts.
SLOT_BITS = 30
SPELLING_ORDERS, TRUST = 4, 1.5
#: Levels of evidence for two words and for one.
LEVELS_TWO, LEVELS_ONE = 6, 10
GATES = LEVELS_TWO * LEVELS_ONE * 2
#: Predictions are kept in steps of a 16th power of two; gates learn from steps that are COARSE times as long.
STEPS, COARSE = 512, 8
_LEAST, _NEW = 64, STEPS - 1
_END = mix(np.zeros(1, np.uint64))
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def _packed_numbers(values: np.ndarray) -> bytes:
    """Numbers in little space: the lowest bytes of all come first, then the next ones."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _unpacked_numbers(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _parts(limit: int):
    """Pack a task's rows into parts of about ``limit`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, part = [], 0, TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": [part], "texts": [_packed(pa.Table.from_batches(held))]})

        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column("size").to_numpy() + 16)])
            start = 0
            while start < batch.num_rows:
                stop = min(int(np.searchsorted(ends, ends[start] + limit - size)), batch.num_rows)
                stop = max(stop, start + 1)
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop] - ends[start])
                start = stop
                if size >= limit:
                    yield row()
                    held, size, part = [], 0, part + 1
        if held:
            yield row()

    return run


def _spellings(texts: pa.ChunkedArray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the ``chosen`` tokens, each with the space that ends it.

    Returns which token each byte belongs to, and its keys with none, one, two ... bytes before it.
    """
    data, offsets = utf8_bytes(texts)
    starts = word_starts(data, offsets)
    stops = np.minimum(np.append(starts[1:], len(data))[: len(starts)], offsets[np.searchsorted(offsets, starts, "right")])
    ends_at = rows[1:] - np.arange(1, len(rows))
    starts, stops = np.insert(starts, ends_at, 0)[chosen], np.insert(stops, ends_at, 0)[chosen]
    lengths = stops - starts + 1
    owner = np.repeat(np.arange(len(chosen)), lengths)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbols = _LOWER[data[np.minimum(starts[owner] + at, len(data) - 1)]] if len(data) else np.full(len(owner), 32)
    gap = (symbols == 32) | ((symbols >= 9) & (symbols <= 13)) | (at == lengths[owner] - 1)
    again = gap & np.concatenate([[False], gap[:-1]]) & (at > 0)
    symbols, owner, at = np.where(gap, 32, symbols)[~again], owner[~again], at[~again]
    # a run of up to five bytes is a number; bytes before the word count as 256
    keys, run = [], np.zeros(len(symbols), np.uint64)
    for back in range(SPELLING_ORDERS + 1):
        before = np.concatenate([np.zeros(back, np.int64), symbols])[: len(symbols)]
        run = run + (np.where(at >= back, before, 256).astype(np.uint64) + np.uint64(1) << np.uint64(9 * back))
        keys.append(mix(run))
    return owner, np.array(keys)


class _Part:
    """The words of a part's texts, and the keys of all runs of words or bytes whose counts it needs."""

    def __init__(self, packed: pa.Table, slot_bits: int):
        self.table = _unpacked(packed["texts"][0])
        self.shift = np.uint64(64 - slot_bits)
        words, rows = hash_words(*utf8_bytes(self.table["text"]))
        words = np.insert(words, rows[1:], _END[0])
        self.rows = rows + np.arange(len(rows))
        self.sizes = np.diff(self.rows)
        self.firsts, self.lasts = self.rows[:-1], self.rows[1:] - 1
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.train = self.table["train"].to_numpy()[self.text].astype(bool)
        coded = pa.array(words).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        order = np.argsort(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words, self.word = distinct[order], place[coded.indices.to_numpy()]
        self.own_words = np.bincount(self.word[self.train], minlength=len(self.words))

        context = mix(self.table["context"].to_numpy().view(np.uint64))[self.text]
        one = mix(context + words)
        # the end of the text before stands before a text's first word
        two = mix(mix(context ^ np.concatenate([_END, words[:-1]])) + words)
        three = mix(np.concatenate([_END, two[:-1]]) ^ mix(words))
        self.context, self.one, self.two, self.three = (keys >> self.shift for keys in (context, one, two, three))
        inner = self.train.copy()
        inner[self.firsts] = False
        # spelling is learned from words that the part's training texts hold once
        at = np.empty(len(self.words), np.int64)
        at[self.word] = np.arange(len(words))
        rare = np.flatnonzero(self.own_words <= 1)
        owner, spelled = self.spellings(at[rare])
        learned = (self.own_words[rare] == 1)[owner]
        counted = [(self.context, self.train), (self.one, self.train), (self.two, self.train), (self.three, inner), *((keys, learned) for keys in spelled)]
        # the lowest bit says whether a run counts
        runs = np.concatenate([keys for keys, _ in counted])
        runs <<= np.uint64(1)
        runs |= np.concatenate([counts for _, counts in counted])
        del counted, spelled, owner, learned, context, one, two, three
        runs.sort()
        counts = (runs & np.uint64(1)).astype(np.uint8)
        runs >>= np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
        self.runs, self.own_runs = runs[starts], np.add.reduceat(counts, starts, dtype=np.int64)

    def counts_of(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What ``counts``, which has a number for each of the part's runs, says of ``keys``."""
        place_bits = len(keys).bit_length()
        if place_bits <= int(self.shift):
            # sorting numbers that hold key and place is much faster than sorting places by key
            both = keys << np.uint64(place_bits)
            both |= np.arange(len(keys), dtype=np.uint64)
            both.sort()
            order, ordered = (both & np.uint64((1 << place_bits) - 1)).view(np.int64), both >> np.uint64(place_bits)
        else:
            order = np.argsort(keys)
            ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        out = np.empty(len(keys), np.int64)
        out[order] = np.repeat(counts[np.searchsorted(self.runs, ordered[starts])], np.diff(starts, append=len(keys)))
        return out

    def spellings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner, keys = _spellings(self.table["text"], self.rows, chosen)
        return owner, keys >> self.shift


def _asked(ranges: int, slot_bits: int):
    """A part's distinct words and runs, and how often its training texts hold each, by range of keys."""

    def run(packed: pa.Table) -> pa.Table:
        part, out = _Part(packed, slot_bits), []
        for kind, keys, own, bits in (("words", part.words, part.own_words, 64), ("runs", part.runs, part.own_runs, slot_bits)):
            cuts = np.searchsorted(keys, np.array([(k << bits) // ranges for k in range(1, ranges)], np.uint64))
            for k, (some, n) in enumerate(zip(np.split(keys, cuts), np.split(own, cuts))):
                steps = np.diff(some, prepend=np.uint64(0))
                out.append({"part": packed["part"][0].as_py(), "kind": kind, "range": k, "keys": _packed_numbers(steps), "own": _packed_numbers(n)})
        return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("kind", pa.string()), ("range", pa.int64()), ("keys", pa.binary()), ("own", pa.binary())]))

    return run


def _answered(asked: pa.Table) -> pa.Table:
    """Add up a range's counts over all parts, and give each part those of its own keys."""
    keys = [np.cumsum(_unpacked_numbers(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    own = np.concatenate([_unpacked_numbers(n.as_py(), np.int64) for n in asked["own"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, own, len(distinct)).astype(np.int64)
    answers = np.split(counts[at], np.cumsum([len(k) for k in keys])[:-1])
    once = np.arange(len(keys)) == 0
    return pa.table(
        {
            "part": asked["part"],
            "kind": asked["kind"],
            "range": asked["range"],
            "counts": pa.array([_packed_numbers(a) for a in answers], pa.binary()),
            "tokens": once * counts.sum(),
            "distinct": once * np.count_nonzero(counts),
        }
    )


def _step(share: np.ndarray, base: np.ndarray) -> np.ndarray:
    """How many times ``base`` a share is, as a step that is never above it; 0 for next to nothing."""
    known = (share > 0) & (base > 0)
    ratio = np.divide(share, base, out=np.ones(len(share)), where=known)
    return np.where(known, np.clip(np.floor(16 * np.log2(ratio) + 1e-6) + _LEAST, 0, _NEW - 1), 0).astype(np.int64)


def _ratio(step: np.ndarray) -> np.ndarray:
    return np.where(step > 0, 2.0 ** ((step - _LEAST) / 16), 0)


def _predicted(tokens: int, distinct: int, slot_bits: int):
    """Each text's scores but for the gates, and for each of its words the gate and what it has to weigh."""

    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(packed, slot_bits)
        answers = answers.sort_by("range")
        words, runs = (
            np.concatenate([_unpacked_numbers(c.as_py(), np.int64) for c, k in zip(answers["counts"], answers["kind"].to_pylist()) if k == kind])
            for kind in ("words", "runs")
        )
        own = part.train.astype(np.int64)
        every = words[part.word]
        base = np.log10((every + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        others = every - own
        new = others == 0

        one, two, three = (part.counts_of(keys, runs) for keys in (part.one, part.two, part.three))
        after_one, after_two = np.concatenate([[0], one[:-1]]), np.concatenate([[0], two[:-1]])
        after_one[part.firsts] = one[part.lasts]
        after_two[part.firsts] = three[part.firsts] = 0
        inner = own.copy()
        inner[part.firsts] = 0
        seen, after_one, after_two = runs[np.searchsorted(part.runs, part.context[part.firsts])][part.text] - own, after_one - own, after_two - inner
        share = (1 - OVERALL) * (one - own) / np.maximum(seen, 1) + OVERALL * others / max(tokens, 1)
        share_one, share_two = (two - own) / np.maximum(after_one, 1), (three - inner) / np.maximum(after_two, 1)
        # a word that followed the two before it makes it likely that the next one does so too
        foretold = np.concatenate([[False], share_two[:-1] > 0])
        foretold[part.firsts] = False
        level_two = np.minimum(np.frexp(after_two.astype(float))[1], LEVELS_TWO - 1)
        level_one = np.minimum((np.frexp(after_one.astype(float))[1] + 1) // 2, LEVELS_ONE - 1)
        gate = (level_two * LEVELS_ONE + level_one) * 2 + foretold
        steps = [np.where(new, _NEW, _step(s, share)) for s in (share_two, share_one)]
        word = (gate * STEPS + steps[0]) * STEPS + steps[1]

        score = np.log10(np.where(new, 1, share))
        chosen = np.flatnonzero(new)
        if len(chosen):
            owner, keys = part.spellings(chosen)
            counts = np.stack([part.counts_of(k, runs) for k in keys]) - own[chosen][owner]
            p = np.full(len(owner), 1 / 256)
            starts = np.searchsorted(owner, np.arange(len(chosen)))
            spaces = np.append(starts[1:], len(owner)) - 1
            # the bytes before a byte were counted when the last of them was; a word starts as often as one ends
            for order in range(1, SPELLING_ORDERS + 1):
                before = np.concatenate([[0], counts[order - 1][:-1]])
                before[starts] = counts[0][spaces]
                p = np.where(before > 0, (np.minimum(counts[order], before) + TRUST * p) / (before + TRUST), p)
            score[chosen] = np.bincount(owner, np.log10(p), len(chosen))

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(part.text, values, len(part.sizes))

        texts = pa.table(
            {
                "id": part.table["id"],
                "n_tokens": part.sizes,
                "n_known": total(every > 0).astype(np.int64),
                "base_score": total(base),
                "score": total(score),
                "size": part.table["size"],
            }
        )
        coarse = [np.where(new | (s == 0), s, (s - 1) // COARSE * COARSE + COARSE // 2 + 1) for s in steps]
        cells, times = np.unique(((gate * STEPS + coarse[0]) * STEPS + coarse[1])[part.train], return_counts=True)
        out = {"texts": [_packed(texts)], "words": [_packed_numbers(word.astype(np.int32))], "cells": [cells], "times": [times]}
        return pa.table(out)

    return run


def _inputs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's gate, whether it is new, and its predictions as multiples of its share in all texts."""
    gate, two, one = words // STEPS**2, words // STEPS % STEPS, words % STEPS
    return gate, one == _NEW, np.stack([np.ones(len(words)), _ratio(one), _ratio(two)])


def _gate_weights(cells: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each gate, how likely a new word is, and the predictions' weights that make the training words likeliest."""
    gate, new, inputs = _inputs(cells)
    share = (times[new].sum() + 0.5) / (times.sum() + 1)
    escape = (np.bincount(gate[new], times[new], GATES) + share) / (np.bincount(gate, times, GATES) + 1)
    weights = np.full((3, GATES), 1 / 3)
    gate, inputs, times = gate[~new], inputs[:, ~new], times[~new]
    for _ in range(50):
        parts = weights[:, gate] * inputs
        parts *= times / parts.sum(axis=0)
        weights = np.stack([np.bincount(gate, p, GATES) for p in parts]) + 0.1
        weights /= weights.sum(axis=0)
    return escape, weights


def _scored(escape: np.ndarray, weights: np.ndarray, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, words in zip(batch.column("texts"), batch.column("words")):
                texts = _unpacked(packed)
                sizes = texts["n_tokens"].to_numpy()
                gate, new, inputs = _inputs(_unpacked_numbers(words.as_py(), np.int32))
                mixed = np.log10(np.where(new, escape[gate], (1 - escape[gate]) * (weights[:, gate] * inputs).sum(axis=0)))
                score = texts["score"].to_numpy() + np.bincount(np.repeat(np.arange(len(sizes)), sizes), mixed, len(sizes))
                size = texts["size"].to_numpy()
                bits = pa.array(-score / np.log10(2) / np.maximum(size, 1), mask=size == 0)
                columns = [texts["id"].cast(kind), *(texts[c] for c in ("n_tokens", "n_known", "base_score")), pa.array(score), bits]
                yield from pa.table(columns, ["id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]).to_batches()

    return run


def score_texts(
    docs: DataFrame, train: Column, context: Column | None = None, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Score every row of ``docs`` by a model of those for which ``train`` holds.

    ``context`` is a property of a text that its words depend on, such as its
    language. ``group_bytes`` is about how much text one task scores: more
    needs more memory and moves less data.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts), ``score`` (by the full model) and ``bits_per_byte``
    (the score as bits for each byte of text; null without text). Null and blank
    texts are one end. Repeated rows each get a row, rows without an id too; other columns are ignored.
    An empty table gives no rows.
    """
    scratch = ScratchTables(docs.sparkSession, "language-model")
    text = F.col(text_col)
    texts = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
        F.xxhash64(F.lit("") if context is None else context).alias("context"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"),
    )
    kind = texts.schema["id"].dataType
    parts = scratch.save(texts.mapInArrow(_parts(group_bytes), "part long, texts binary"), "parts")
    ranges = max(parts.count(), 1)
    slot_bits = min(SLOT_BITS + ranges.bit_length(), 63)
    asked = parts.groupBy("part").applyInArrow(_asked(ranges, slot_bits), "part long, kind string, range long, keys binary, own binary")
    answers = asked.groupBy("kind", "range").applyInArrow(
        _answered, "part long, kind string, range long, counts binary, tokens long, distinct long"
    )
    answers = scratch.save(answers, "answers")
    tokens, distinct = answers.where("kind = 'words'").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    predicted = (
        parts.groupBy("part")
        .cogroup(answers.select("part", "kind", "range", "counts").groupBy("part"))
        .applyInArrow(_predicted(tokens, distinct, slot_bits), "texts binary, words binary, cells array<long>, times array<long>")
    )
    predicted = scratch.save(predicted, "predicted")
    # the gates learn from all training words, counted in at most GATES * (STEPS / COARSE)**2 cells
    cells = predicted.select(F.inline(F.arrays_zip("cells", "times"))).groupBy("cells").agg(F.sum("times").alias("times")).toArrow()
    escape, weights = _gate_weights(cells["cells"].to_numpy(), cells["times"].to_numpy())
    scored = predicted.select("texts", "words").mapInArrow(
        _scored(escape, weights, to_arrow_type(kind)),
        f"id {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    )
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )
