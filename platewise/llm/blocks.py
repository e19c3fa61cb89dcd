"""Whole texts as byte arrays: the shared first step of the numpy operators.

Spark hands a task its rows as Arrow batches.  :func:`text_blocks` cuts them
into blocks of bounded size, and :func:`split_words` finds the words of all
texts of a block at once, so no Python code runs per row or per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20

#: Separators: the space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Separators: every ASCII character that is no lower-case letter and no digit.
NON_ALPHANUMERIC = np.zeros(256, bool)
NON_ALPHANUMERIC[:0x80] = [not chr(c).isalnum() or chr(c).isupper() for c in range(0x80)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Block:
    """Some rows with the UTF-8 bytes of their texts, one after another.

    ``bounds[i]:bounds[i + 1]`` are the bytes of row ``i``; a null text has none.
    """

    def __init__(self, rows: pa.RecordBatch, text: str):
        self.rows = rows
        column = pc.fill_null(self.column(text).cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        if len(column):
            ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        else:
            ends = np.zeros(1, np.int64)
        letters = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = letters[ends[0] : ends[-1]]
        self.bounds = ends - ends[0]

    def __len__(self) -> int:
        return self.rows.num_rows

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes; a longer text is a block of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield Block(batch.slice(first, last - first), text)
            first = last


class Words:
    """The words of a block, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``bounds[i]:bounds[i + 1]``
    are the words of row ``i``; ``letters`` holds the words without separators.
    """

    def __init__(self, data: np.ndarray, row_bounds: np.ndarray, separators: np.ndarray):
        inside = ~separators[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[row_bounds] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[row_bounds] = False
        self.data = data
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[1:]) + 1
        self.bounds = np.searchsorted(self.start, row_bounds)
        self.letters = data[inside]

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each word, and the distinct words that the codes index."""
        if not len(self):
            return np.zeros(0, np.int64), pa.array([], pa.large_binary())
        offsets = np.zeros(len(self) + 1, np.int64)
        np.cumsum(self.end - self.start, out=offsets[1:])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)]
        ).dictionary_encode()
        return words.indices.to_numpy().astype(np.int64), words.dictionary


def split_words(block: Block, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """Find the words of every text, after lower-casing A to Z if asked."""
    return Words(LOWER[block.data] if lower else block.data, block.bounds, separators)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, eight bytes at a time, as signed numbers."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    letters = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(8, np.uint8)])
    octets = np.ndarray((len(letters) - 7,), "<u8", letters, strides=(1,))
    start, left = ends[:-1], np.diff(ends)
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    active = np.flatnonzero(left > 0)
    while len(active):
        unused = np.maximum(0, 8 - left[active]).astype(np.uint64) * np.uint64(8)
        piece = octets[start[active]] << unused
        out[active] = mix(out[active] * np.uint64(0x9E3779B97F4A7C15) + piece)
        start, left = start + 8, left - 8
        active = active[left[active] > 0]
    return out.view(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums of them make good hashes."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def sequence_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` consecutive values."""
    count = max(0, len(values) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + values[i : i + count].view(np.uint64))
    return out
