"""A compact n-gram trie: Elias-Fano levels, quantised probabilities.

Each level is one sorted sequence of ``parent * symbols + symbol`` numbers.
The sequence rises, so Elias-Fano coding stores a node in about two bits more
than the logarithm of the mean gap.  A second rising sequence points from each
node to its first child.  A query asks for the successor of a symbol inside the
range of one context.  All arrays lie in one flat buffer, which a process maps
into memory and reads in place.
"""

from __future__ import annotations

import json
import mmap

import numpy as np

#: Log10 probabilities are stored in steps of this size, in 16 bits.
STEP = 1e-3

def elias_fano(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Code a rising sequence of numbers below ``universe``."""
    n = max(1, len(values))
    low = max(0, int(universe // n).bit_length() - 1)
    values = values.astype(np.int64)
    bits = np.zeros((((universe >> low) + len(values) + 1) // 64 + 1) * 64, np.uint8)
    bits[(values >> low) + np.arange(len(values))] = 1
    tails = values & ((1 << low) - 1)
    spread = np.empty((len(values), low), np.uint8)
    for bit in range(low):
        spread[:, bit] = tails >> bit & 1
    return {
        "high": np.packbits(bits, bitorder="little"),
        "low": np.concatenate([np.packbits(spread.ravel(), bitorder="little"), np.zeros(9, np.uint8)]),
        "shape": np.array([low, len(values)], np.int64),
    }


class Rising:
    """Reads a coded sequence; every method takes and returns whole arrays.

    ``first[h]`` is the place of the first number whose high part is ``h`` or more.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, shape: np.ndarray):
        self.low_bits, self.length = int(shape[0]), int(shape[1])
        zeros = np.flatnonzero(np.unpackbits(high, bitorder="little") == 0)
        self.first = np.concatenate([[0], zeros - np.arange(len(zeros))]).astype(np.int32)
        self.octets = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))

    def low_part(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        return (self.octets[at >> 3] >> (at & 7).astype(np.uint64)).astype(np.int64) & ((1 << self.low_bits) - 1)

    def unpack(self) -> np.ndarray:
        high = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return high << self.low_bits | self.low_part(np.arange(self.length))

    def successor(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number >= the value in ``first:last``, or ``last``, and whether it equals the value.

        The high parts narrow the range; a binary search over the low parts ends it.
        """
        top, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        lo = np.maximum(first, self.first[top]).astype(np.int64)
        hi = np.maximum(lo, np.minimum(last, self.first[top + 1]))
        end, active = hi.copy(), np.flatnonzero(lo < hi)
        while len(active):
            middle = (lo[active] + hi[active]) >> 1
            less = self.low_part(middle) < low[active]
            lo[active[less]] = middle[less] + 1
            hi[active[~less]] = middle[~less]
            active = active[lo[active] < hi[active]]
        equal = lo < end
        equal[equal] = self.low_part(lo[equal]) == low[equal]
        return lo, equal


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """One flat buffer: a header, then each array at a multiple of eight bytes."""
    places, at = {}, 0
    for name, array in arrays.items():
        places[name] = [array.dtype.str, at, len(array)]
        at += -(-array.nbytes // 8) * 8
    header = json.dumps(places).encode()
    header = len(header).to_bytes(8, "little") + header + b" " * (-len(header) % 8)
    return header + b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays.values())


def build(symbols: int, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> bytes:
    """A trie over ``symbols`` symbols.

    Each level has, for nodes sorted by parent and symbol, the ``parent`` node in
    the level above, the ``symbol``, the log10 ``probability`` of the symbol
    after its context and the log10 ``backoff`` weight of the node as a context.
    """
    arrays, parents = {"size": np.array([symbols, len(levels)], np.int64)}, 1
    for k, (parent, symbol, probability, backoff) in enumerate(levels):
        numbers = elias_fano(parent * symbols + symbol, parents * symbols)
        pointers = elias_fano(np.searchsorted(parent, np.arange(parents + 1)), len(parent) + 1)
        arrays |= {f"{k}.symbols.{n}": a for n, a in numbers.items()}
        arrays |= {f"{k}.pointers.{n}": a for n, a in pointers.items()}
        for name, value in (("probability", probability), ("backoff", backoff)):
            arrays[f"{k}.{name}"] = np.clip(np.round(-value / STEP), 0, 65535).astype(np.uint16)
        parents = len(parent)
    return pack(arrays)


class Trie:
    """A trie mapped into memory."""

    def __init__(self, buffer: bytes):
        memory = mmap.mmap(-1, len(buffer))
        memory.write(buffer)
        start = 8 + int.from_bytes(memory[:8], "little")
        places, start = json.loads(memory[8:start]), -(-start // 8) * 8
        arrays = {n: np.frombuffer(memory, d, size, start + at) for n, (d, at, size) in places.items()}
        self.symbols, self.order = map(int, arrays["size"])
        part = lambda k, name: Rising(*(arrays[f"{k}.{name}.{x}"] for x in ("high", "low", "shape")))
        self.levels = [
            (part(k, "symbols"), part(k, "pointers").unpack(), arrays[f"{k}.probability"], arrays[f"{k}.backoff"])
            for k in range(self.order)
        ]

    def child(self, level: int, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The node of ``symbol`` under each ``parent`` node of the level above, or -1."""
        numbers, pointers, _, _ = self.levels[level]
        found = np.full(len(parent), -1, np.int64)
        known = np.flatnonzero(parent >= 0)
        if not len(known) or not numbers.length:
            return found
        parent = parent[known]
        target = parent * self.symbols + symbol[known]
        at, equal = numbers.successor(target, pointers[parent], pointers[parent + 1])
        found[known[equal]] = at[equal]
        return found

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of the last word of each n-gram after the words before it.

        Each column of ``grams`` is one n-gram.  Where it is missing, its context's backoff
        weight is added and the next shorter context is tried.
        """
        score, left = np.zeros(grams.shape[1]), np.arange(grams.shape[1])
        for first in range(len(grams)):
            context = np.zeros(len(left), np.int64)
            for level, word in enumerate(grams[first:-1, left]):
                context = self.child(level, context, word)
            level = len(grams) - 1 - first
            node = self.child(level, context, grams[-1, left])
            hit, weigh = node >= 0, (node < 0) & (context >= 0)
            score[left[hit]] -= self.levels[level][2][node[hit]] * STEP
            if level:
                score[left[weigh]] -= self.levels[level - 1][3][context[weigh]] * STEP
            left = left[~hit]
        return score
