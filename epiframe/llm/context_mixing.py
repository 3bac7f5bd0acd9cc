"""Probabilities of symbols, predicted bit by bit from several contexts at once.

Symbols are the leaves of a binary tree, so each is a path of bits. At every
bit, each predictor looks up in a hashed table how often 0 and 1 followed there in its
own context, and leans on the predictor before it where it has seen little. A logistic mixer
weighs the predictions, with weights of their own for each level of evidence; a
last table corrects the mix where it was wrong before. Weights and corrections
are learned online from the symbols that count for training. Those were counted
themselves, so each is judged with its own count taken back.
"""

from __future__ import annotations

import numpy as np

STEP_BITS = 1 << 16
LEVELS, DEPTHS, STEPS = 8, 8, 49
RATE = 0.2
TRUST = 1.5
LEAST = np.float32(1e-6)
_NODE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class BitTree:
    """A binary tree over weighted symbols; both sides of a node weigh about the same."""

    def __init__(self, weights: np.ndarray):
        size = len(weights)
        total = np.concatenate([[0], np.cumsum(weights)]).astype(np.int64)
        low, high = np.zeros(size, np.int64), np.full(size, size)
        self.zeros, self.ones = np.zeros((2, size + 1), np.int64)
        symbols, nodes, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        inner = np.arange(size if size > 1 else 0)
        while len(inner):
            a, b = low[inner], high[inner]
            middle = np.clip(np.searchsorted(total, (total[a] + total[b]) / 2), a + 1, b - 1)
            bit = inner >= middle
            self.zeros[middle], self.ones[middle] = total[middle] - total[a], total[b] - total[middle]
            for out, values in ((symbols, inner), (nodes, middle), (bits, bit)):
                out.append(values)
            low[inner], high[inner] = np.where(bit, middle, a), np.where(bit, b, middle)
            inner = inner[high[inner] - low[inner] > 1]
        symbol = np.concatenate(symbols)
        order = np.argsort(symbol, kind="stable")
        self.nodes, self.bits = np.concatenate(nodes)[order], np.concatenate(bits)[order].astype(np.int64)
        self.lengths = np.bincount(symbol, minlength=size)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every bit of ``symbols``: which of them it belongs to, its place in the path, its node and its value."""
        lengths = self.lengths[symbols]
        owner = np.repeat(np.arange(len(symbols)), lengths)
        depth = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = depth + self.starts[symbols][owner]
        return owner, depth, self.nodes[at], self.bits[at]


def _slots(context: np.ndarray, owner: np.ndarray, node: np.ndarray, size_bits: int) -> np.ndarray:
    """Where the count of zeros of each bit's context is kept; that of ones follows it."""
    key = (context[owner] ^ (node.astype(np.uint64) * _NODE)) * _SPREAD
    return ((key >> np.uint64(64 - size_bits)) << np.uint64(1)).astype(np.int64)


def mixed_log10(tree: BitTree, symbols: np.ndarray, contexts: list[np.ndarray], counted: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Each symbol's log10 probability in its ``contexts`` (64-bit keys, from the most general to the most specific).

    ``counted`` marks those that train the model and that the tree's weights count,
    and ``times`` says how often each occurs. The tables grow with the number of bits in them.
    """
    out = np.zeros(len(symbols))
    lengths = tree.lengths[symbols]
    size_bits = max(10, int(lengths[counted].sum() // 2).bit_length())
    tables = np.zeros((len(contexts), 2 << size_bits), np.int32)

    def steps(rows: np.ndarray):
        ends = np.cumsum(lengths[rows])
        cuts = np.searchsorted(ends, np.arange(STEP_BITS, ends[-1] if len(ends) else 0, STEP_BITS))
        for part in np.split(rows, np.unique(cuts)):
            if len(part):
                yield part, *tree.paths(symbols[part])

    for part, owner, depth, node, bit in steps(np.flatnonzero(counted)):
        for table, context in zip(tables, contexts):
            np.add.at(table, _slots(context[part], owner, node, size_bits) + bit, times[part][owner].astype(np.int32))

    gates = 2 * len(contexts) * LEVELS * DEPTHS
    weights = np.zeros((len(contexts) + 1, gates), np.float32)
    weights[-1] = 1
    hits = np.zeros((2, gates * STEPS))
    middle = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS // 2) / 3))
    hits[0] += 50
    hits[1] += 50 * np.tile(middle, gates)
    level = np.minimum(np.log2(np.arange(1 << 12) + 1) * 1.0, LEVELS - 1).astype(np.int64)
    for learns in (True, False):
        for part, owner, depth, node, bit in steps(np.flatnonzero(counted == learns)):
            own = int(learns)
            ones = tree.ones[node] - own * bit
            share = ((ones + 0.01) / (tree.zeros[node] + tree.ones[node] - own + 0.02)).astype(np.float32)
            p = np.clip(share, LEAST, 1 - LEAST)
            inputs, evidence, alike = [np.log(p / (1 - p))], np.zeros(len(bit), np.int64), np.zeros(len(bit), bool)
            for k, (table, context) in enumerate(zip(tables, contexts)):
                slot = _slots(context[part], owner, node, size_bits)
                ones = table[slot + 1] - own * bit
                zeros = table[slot] - own * (1 - bit)
                seen = zeros + ones
                p = np.clip((ones.astype(np.float32) + np.float32(TRUST) * p) / (seen.astype(np.float32) + np.float32(TRUST)), LEAST, 1 - LEAST)
                inputs.append(np.log(p / (1 - p)))
                known = seen > 0
                evidence = np.where(known, k * LEVELS + level[np.minimum(seen, len(level) - 1)], evidence)
                alike = np.where(known, (ones == 0) | (zeros == 0), alike)
            # where only one value was ever seen, each bit that agreed makes the next one surer
            gate = (evidence * DEPTHS + np.minimum(depth, DEPTHS - 1)) * 2 + alike
            rates = (hits[1] / hits[0]).astype(np.float32)
            mix = sum(weights[j][gate] * x for j, x in enumerate(inputs))
            mixed = 1 / (1 + np.exp(-np.clip(mix, -13, 13)))
            cell = gate * STEPS + np.clip(np.rint(mix * 3) + STEPS // 2, 0, STEPS - 1).astype(np.int64)
            inner = np.abs(mix) < (STEPS // 2) / 3
            final = np.where(inner, (mixed + rates[cell]) / 2, mixed)
            out[part] = np.bincount(owner, np.log10(np.where(bit == 1, final, 1 - final)), len(part))
            if learns:
                often = times[part][owner]
                n, error = np.maximum(np.bincount(gate, often, gates), 50), often * (bit - mixed)
                for w, x in zip(weights, inputs):
                    w += (RATE * np.bincount(gate, error * x, gates) / n).astype(np.float32)
                hits[0] += np.bincount(cell, often, gates * STEPS)
                hits[1] += np.bincount(cell, often * bit, gates * STEPS)
    return out
