"""Sorted runs of keys, compressed and dealt out to the parts of a table.

Counting or looking up a key for every word or byte of a corpus would make a row
of each.  Here a task sends each part one compressed row for some million keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import mix

PACKED = "part int, kind int, docs binary, keys binary, extra binary"


#: Bytes of text for each part of a table, so that a part fits in a task at every size.
PART_BYTES = 64 << 20


def part_count(docs: DataFrame) -> int:
    """Parts for tables of keys from the documents' texts: in proportion to them, at least the session's."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers by the bytes of their differences; rows of an array follow each other."""
    steps = np.diff(numbers.astype(np.int64).ravel(), prepend=0)
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return steps.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel())


def deal(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(keys.astype(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed_rows(keys: np.ndarray, extra: np.ndarray, parts: int, kind: int, docs: bytes) -> pa.RecordBatch:
    """One row for each part, with its keys (which must be sorted) and what goes with them:
    a number for each key, or several rows of numbers."""
    part = deal(keys, parts).astype(np.uint16 if parts < 65536 else np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
    keys, extra = keys[order], extra[..., order]
    used = np.flatnonzero(np.diff(bounds))
    pieces = [(bounds[p], bounds[p + 1]) for p in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([kind] * len(used), pa.int32()),
         pa.array([docs] * len(used), pa.binary()), pa.array([pack(keys[a:b]) for a, b in pieces], pa.binary()),
         pa.array([pack(extra[..., a:b]) for a, b in pieces], pa.binary())],
        ["part", "kind", "docs", "keys", "extra"])
