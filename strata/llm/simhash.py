"""Near-duplicate texts by SimHash, linked with a self-join over binary tries.

Fingerprints that differ in at most three of 64 bits agree in one of four 16-bit
blocks, so four tries, each with another block on top, are dealt out by that
block.  In a trie, pairs of nodes are followed down together; their differing
bits add up, and a pair over the error budget is dropped with all below it.
Only distinct fingerprints enter, and a task returns a spanning forest of the
links that it finds, so groups of copies never become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.text import SPACES, chunks, find_words, lowering_table, ranges
from strata.session import new_run_dir

_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5))
#: Distinct fingerprints that a task holds at once, and beyond which a group is split.
GROUP_ROWS = 50_000
#: Bits below the shared block by which a large group is split into node pairs.
SPLIT_BITS = 6
FRONTIER = 1 << 20


def _wrapped(x: int) -> np.uint64:
    return np.uint64(x % (1 << 64))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(state + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of ``data`` at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    halves = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    sizes, at = (ends - starts).astype(np.uint64), starts.copy()
    hashes = np.full(len(starts), _wrapped(seed + int(_P5)))
    long = np.flatnonzero(sizes >= 32)
    if len(long):
        p1, p2 = int(_P1), int(_P2)
        state = [np.full(len(long), _wrapped(s)) for s in (seed + p1 + p2, seed + p2, seed, seed - p1)]
        going = np.arange(len(long))
        while len(going):
            for k in range(4):
                state[k][going] = _round(state[k][going], lanes[at[long[going]] + 8 * k])
            at[long[going]] += 32
            going = going[ends[long[going]] - at[long[going]] >= 32]
        merged = sum(_rotate(s, r) for s, r in zip(state, (1, 7, 12, 18)))
        for s in state:
            merged = (merged ^ _round(np.zeros_like(s), s)) * _P1 + _P4
        hashes[long] = merged
    hashes += sizes
    for _ in range(3):
        some = np.flatnonzero(ends - at >= 8)
        hashes[some] = _rotate(hashes[some] ^ _round(np.uint64(0), lanes[at[some]]), 27) * _P1 + _P4
        at[some] += 8
    some = np.flatnonzero(ends - at >= 4)
    hashes[some] = _rotate(hashes[some] ^ (halves[at[some]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[some] += 4
    for _ in range(3):
        some = np.flatnonzero(ends > at)
        hashes[some] = _rotate(hashes[some] ^ (padded[at[some]].astype(np.uint64) * _P5), 11) * _P1
        at[some] += 1
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _P2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _P3
    return hashes ^ (hashes >> np.uint64(32))


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint for each group ``hashes[first[i]:first[i + 1]]``: bits set in over half."""
    sizes = np.diff(first)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Eight byte-wide counters fit into a word, so sums run over at most 255 hashes.
    parts = -(-sizes[full] // 255)
    heads = np.repeat(first[:-1][full], parts) + 255 * ranges(np.zeros(len(full)), parts)
    groups = np.cumsum(parts) - parts
    for low in range(8):
        ones = np.add.reduceat((hashes >> np.uint64(low)) & np.uint64(0x0101010101010101), heads)
        counts = np.add.reduceat(ones.view(np.uint8).reshape(-1, 8).astype(np.int64), groups)
        bits = (2 * counts > sizes[full][:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= bits[:, byte] << np.uint64(8 * byte + low)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """SimHash (doc_id, fingerprint: long) over all shingles of whole texts.

    Words are runs between white space, A-Z lowered.  A text with fewer words
    than ``shingle`` is one shingle; null and word-less texts get fingerprint 0.
    """
    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lowering_table(SPACES)
        table[0] = 1  # a zero byte is part of a word; it is put back below
        for chunk in chunks(batches, 2 << 20):
            words = find_words(chunk, table)
            joined = words.lower
            if len(joined) and not chunk.data.all():
                joined = np.where(chunk.data == 0, np.uint8(0), joined)
            kept = words.lower != 0
            spaces = words.ends[words.ends < len(kept)]
            spaces = spaces[~kept[spaces]]
            kept[spaces] = True
            joined = joined.copy()
            joined[spaces] = 0x20
            moved = np.concatenate([[0], np.cumsum(kept)])
            starts, ends, first = moved[words.starts], moved[words.ends], words.first
            sizes = np.diff(first)
            count = np.where(sizes, np.maximum(sizes - shingle + 1, 1), 0)
            begin = ranges(first[:-1], count)
            last = np.minimum(begin + shingle, np.repeat(first[1:], count)) - 1
            hashes = xxh64(joined[kept], starts[begin], ends[last])
            found = majority_bits(hashes, np.concatenate([[0], np.cumsum(count)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.ids.astype(np.int64)), pa.array(found.view(np.int64))],
                ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


class Forest:
    """Disjoint sets over 0..n-1; each root is its set's smallest member."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_tries(values: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> Forest:
    """Link all values within ``budget`` differing bits under the given node pairs.

    ``values`` is sorted within each trie.  A row of ``pairs`` is (from, to, from,
    to, errors): two nodes as ranges of ``values`` that agree in all of their
    first ``depth`` bits but for so many errors; the same range twice joins a
    node with itself.
    """
    forest = Forest(len(values))
    waiting = [(depth, pairs)]
    zeros: dict[int, np.ndarray] = {}
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > FRONTIER:
            waiting += [(depth, pairs[FRONTIER:])]
            pairs = pairs[:FRONTIER]
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 16
        if depth == 64:
            small[:] = True
        _link_leaves(values, pairs[small], budget, forest)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if depth not in zeros:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        a0, a1, b0, b1, errors = pairs.T
        a, b = (low + zeros[depth][high] - zeros[depth][low] for low, high in ((a0, a1), (b0, b1)))
        other = a0 != b0
        below = np.concatenate([
            np.stack([a0, a, b0, b, errors], 1), np.stack([a, a1, b, b1, errors], 1),
            np.stack([a0, a, b, b1, errors + 1], 1),
            np.stack([a, a1, b0, b, errors + 1], 1)[other]])
        below = below[(below[:, 4] <= budget) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        if len(below):
            waiting.append((depth + 1, below))
    return forest


def _link_leaves(values: np.ndarray, pairs: np.ndarray, budget: int, forest: Forest) -> None:
    for some in np.array_split(pairs, len(pairs) // FRONTIER + 1):
        a0, a1, b0, b1, _ = some.T
        each = (a1 - a0) * (b1 - b0)
        k, row = ranges(np.zeros(len(some)), each), np.repeat(np.arange(len(some)), each)
        a, b = a0[row] + k // (b1 - b0)[row], b0[row] + k % (b1 - b0)[row]
        near = (np.bitwise_count(values[a] ^ values[b]) <= budget) & (a != b)
        forest.link(a[near], b[near])


def near_links(spark: SparkSession, prints: DataFrame, budget: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``budget`` (up to 3) bits.

    The edges span the same components as all links would.  A group that shares
    a block and is large is split into pairs of nodes some levels further down.
    """
    turned = (prints.select("fingerprint").distinct()
              .withColumn("turn", F.explode(F.array(*map(F.lit, range(4)))))
              .withColumn("value", F.expr("shiftleft(fingerprint, 16 * turn) | "
                                          "shiftrightunsigned(fingerprint, (64 - 16 * turn) % 64)"))
              .withColumn("trie", F.expr("turn * 65536 + shiftrightunsigned(value, 48)"))
              .withColumn("node", F.expr(f"shiftrightunsigned(value, {48 - SPLIT_BITS}) & {(1 << SPLIT_BITS) - 1}")))
    # At most 4 x 65,536 rows, whatever the size of the input.
    large = turned.groupBy("trie").count().where(F.col("count") > GROUP_ROWS).select("trie", F.lit(True).alias("large"))
    apart = F.array(*[F.lit(x) for x in range(1 << SPLIT_BITS) if x.bit_count() <= budget])
    dealt = (turned.join(F.broadcast(large), "trie", "left")
             .withColumn("other", F.explode(F.when(F.col("large"), apart).otherwise(F.array(F.lit(0)))))
             .withColumn("other", F.col("node").bitwiseXOR(F.col("other")))
             .select("trie", "turn", "value",
                     F.when(F.col("large"), F.least("node", "other")).otherwise(-1).cast("long").alias("a"),
                     F.when(F.col("large"), F.greatest("node", "other")).otherwise(-1).cast("long").alias("b")))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for batch in batches:
            new = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                            for c in ("trie", "a", "b", "turn", "value")])
            held = np.concatenate([held, new], 1)
            if held.shape[1] >= GROUP_ROWS:
                whole = int(np.flatnonzero((held[:3] != held[:3, -1:]).any(0))[-1:].sum() + 1)
                if whole > 1:
                    yield _group_links(held[:, :whole], budget)
                    held = held[:, whole:]
        if held.shape[1]:
            yield _group_links(held, budget)
    return (dealt.repartition("trie", "a", "b").sortWithinPartitions("trie", "a", "b")
            .mapInArrow(links, "a long, b long"))


def _group_links(rows: np.ndarray, budget: int) -> pa.RecordBatch:
    values = rows[4].view(np.uint64) if rows[4].flags.c_contiguous else rows[4].copy().view(np.uint64)
    order = np.lexsort((values, rows[2], rows[1], rows[0]))
    rows, values = rows[:, order], values[order]
    heads = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(0)])
    ends = np.r_[heads[1:], len(values)]
    a, b = rows[1, heads], rows[2, heads]
    pairs = np.stack([heads, ends, heads, ends, np.zeros_like(heads)], 1)
    # Two different nodes: the first one's values come before the second one's.
    node = (values >> np.uint64(48 - SPLIT_BITS)).astype(np.int64) & ((1 << SPLIT_BITS) - 1)
    first = np.concatenate([[0], np.cumsum(node == np.repeat(a, ends - heads))])
    cross = np.flatnonzero(a != b)
    middle = heads[cross] + first[ends[cross]] - first[heads[cross]]
    pairs[cross, 1], pairs[cross, 2] = middle, middle
    pairs[cross, 4] = np.bitwise_count(a[cross] ^ b[cross])
    pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])]
    split = np.isin(pairs[:, 0], heads[a >= 0])
    root = join_tries(values, pairs[~split], 16, budget).root
    if split.any():
        forest = join_tries(values, pairs[split], 16 + SPLIT_BITS, budget)
        own = np.flatnonzero(forest.root != np.arange(len(root)))
        root[own] = forest.root[own]
    back = (64 - 16 * rows[3].astype(np.uint64)) % np.uint64(64)
    prints = ((values << back) | (values >> ((np.uint64(64) - back) % np.uint64(64)))).view(np.int64)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, budget: int = 3) -> DataFrame:
    """Group documents (unique, non-null doc_id; text) whose fingerprints link.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id that
    links lead to.  Every document has a row; other columns are ignored.
    """
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    near_links(spark, prints, budget).write.parquet(f"{folder}/links")
    roots = components(spark, spark.read.parquet(f"{folder}/links"))
    first = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .join(roots, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = first.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
