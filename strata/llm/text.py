"""Whole texts as byte arrays: chunking, word bounds and word hashes in numpy.

Tasks that read every byte of the corpus work on a few megabytes of UTF-8 at a
time, so their memory does not depend on the number of documents.  A single
longer text forms a chunk of its own; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII bytes that are neither digits nor letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


@dataclass
class Chunk:
    """Some whole texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.RecordBatch | None = None  # with all columns


@dataclass
class Words:
    """Words of a chunk in order; ``lower`` has A-Z lowered and separators as 0."""
    lower: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # the first word of each text, and the number of all words


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column's bytes and offsets; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], target: int = 4 << 20) -> Iterator[Chunk]:
    """Group rows (id, text) into chunks of about ``target`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(batch.column(1))
        row = 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + target, "right")) - 1)
            yield Chunk(ids[row:end], data[offsets[row]:offsets[end]],
                        offsets[row:end + 1] - offsets[row], batch.slice(row, end - row))
            row = end


def lowering_table(separators: bytes) -> np.ndarray:
    """Byte to lower-case byte, with every separator (and the zero byte) as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


def find_words(chunk: Chunk, table: np.ndarray) -> Words:
    lower = table[chunk.data]
    inside = lower != 0
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    begins = inside.copy()
    begins &= ~before[:-1]
    inner = chunk.offsets[:-1][chunk.offsets[:-1] < len(inside)]
    begins[inner] = inside[inner]
    starts = np.flatnonzero(begins)
    stops = np.ones(len(inside) + 1, bool)
    stops[:-1] = begins | ~inside
    ends = np.flatnonzero(stops[1:] & inside) + 1
    return Words(lower, starts, ends, np.searchsorted(starts, chunk.offsets))


class WordHasher:
    """64-bit polynomial hashes of words, from one running sum over the bytes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, words: Words) -> np.ndarray:
        size = len(words.lower)
        if len(self._up) <= size:
            self._up, self._down = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base)]))
                for base in (_BASE, _UNBASE))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.lower] * self._up[:size], out=sums[1:])
        return mix((sums[words.ends] - sums[words.starts]) * self._down[words.starts])


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly, so that their top bits can deal out partitions."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``starts[i] .. starts[i] + lengths[i] - 1``, one after another."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts.astype(np.int64) - before, lengths) + np.arange(lengths.sum())
