"""Remove passages that an earlier document has too, found with a Burrows-Wheeler transform.

A window is a string of ``length`` bytes.  Each window is named by the smallest
hash of the 16-byte strings in it, so equal windows have equal names, and runs of
windows with one name form segments.  Only segments whose name occurs in several
documents go on: they are dealt out by name, and each task builds the transform
of the distinct contents of names that have more than one.  A name with many contents is dealt out in
blocks, whose windows are then compared by hash.  Starting from the interval of all suffixes,
backward extension splits intervals breadth first, which finds common prefixes by
increasing length; it stops at ``length``, when suffixes that are still together
begin with the same window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packed import PACKED, deal, pack, packed_rows, part_count, unpack
from strata.llm.simhash import xxh64
from strata.llm.text import Chunk, chunks, mix, ranges, text_bytes
from strata.session import new_run_dir

ANCHOR = 16
NAME_BITS = 40
_FLUSH = 2_000_000
#: Bytes of text read, and of segments transformed, at once: few enough for the processor's cache.
CHUNK_BYTES = 1 << 18
TRANSFORM_BYTES = 1 << 20
#: A name with more bytes of segments is dealt out in blocks of about this size.
BLOCK_BYTES = 1 << 18


def segments(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(name, text, first byte, end) of each run of equally named windows, bytes within the chunk."""
    size = len(chunk.data)
    if size < length:
        return (np.zeros(0, np.int64),) * 4
    padded = np.concatenate([chunk.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    count = size - ANCHOR + 1
    lowest = mix(lanes[:count] * np.uint64(0x9E3779B97F4A7C15) ^ mix(lanes[8:count + 8])) >> np.uint64(64 - NAME_BITS)
    width, reach = length - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    sizes = np.maximum(np.diff(chunk.offsets) - length + 1, 0)
    begins = ranges(chunk.offsets[:-1], sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    names = lowest[begins].astype(np.int64)
    heads = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])]) if len(names) else \
        np.zeros(0, np.int64)
    lasts = np.r_[heads[1:], len(names)][:len(heads)] - 1
    return names[heads], text[heads], begins[heads], begins[lasts] + length


def shared_names(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Names that occur in at least two documents, packed by part."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for chunk in chunks(batches, CHUNK_BYTES):
            names, text, _, _ = segments(chunk, length)
            order = np.lexsort((text, names))
            names, text = names[order], text[order]
            held.append(names[np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])][:len(names)]])
            if sum(map(len, held)) > _FLUSH:
                yield packed_rows(*np.unique(np.concatenate(held), return_counts=True), parts, 0, b"")
                held = []
        if held:
            yield packed_rows(*np.unique(np.concatenate(held), return_counts=True), parts, 0, b"")

    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(unpack(k), unpack(n)) for frame in frames for k, n in zip(frame["keys"], frame.extra)]
        if not held:
            return
        names, counts = map(np.concatenate, zip(*held))
        order = np.argsort(names)
        names, counts = names[order], counts[order]
        heads = np.flatnonzero(np.diff(names, prepend=-1))
        names = names[heads][np.add.reduceat(counts, heads) > 1]
        part = deal(names, parts)
        for p in np.unique(part):
            yield pd.DataFrame({"part": [p], "keys": [pack(names[part == p])]})
    return (docs.mapInArrow(count, PACKED).repartition(parts, "part")
            .mapInPandas(merge, "part int, keys binary"))


def shared_segments(docs: DataFrame, names: DataFrame, length: int, parts: int) -> DataFrame:
    """(doc_id, segment): the numbers of the segments of each text whose names are shared."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, size, total = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            both = np.concatenate(held, axis=1)
            both = both[:, np.argsort(both[0], kind="stable")]
            return packed_rows(both[0], both[1], parts, 1, pack(np.concatenate(ids)))
        for chunk in chunks(batches, CHUNK_BYTES):
            found, text, _, _ = segments(chunk, length)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            held.append(np.stack([found, ((text + size) << 32) | number]))
            ids.append(chunk.ids)
            size, total = size + len(chunk.ids), total + len(found)
            if total > _FLUSH:
                yield packed()
                held, ids, size, total = [], [], 0, 0
        if held:
            yield packed()

    def answer(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, own = None, np.zeros(0, np.int64)
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.part != part:
                    part, own = row.part, np.zeros(0, np.int64)
                if row.kind == 0:
                    own = unpack(row.keys)
                elif len(own):
                    keys = unpack(row.keys)
                    hit = own[np.minimum(np.searchsorted(own, keys), len(own) - 1)] == keys
                    where = unpack(row.extra)[hit]
                    yield pd.DataFrame({"doc_id": unpack(row.docs)[where >> 32], "segment": where & 0xFFFFFFFF})
    stored = names.selectExpr("part", "0 AS kind", "CAST(NULL AS binary) AS docs", "keys", "CAST(NULL AS binary) AS extra")
    return (docs.mapInArrow(ask, PACKED).unionByName(stored).repartition(parts, "part")
            .sortWithinPartitions("part", "kind").mapInPandas(answer, "doc_id long, segment int"))


def segment_contents(docs: DataFrame, length: int) -> DataFrame:
    """Cut the segments numbered in ``segments`` out of (doc_id, text, segments)."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            names, text, begins, ends = segments(chunk, length)
            first = np.searchsorted(text, np.arange(len(chunk.ids)))
            wanted = chunk.rows.column(2)
            at = np.repeat(first, wanted.value_lengths().to_numpy()) + wanted.flatten().to_numpy()
            names, text, begins, ends = names[at], text[at], begins[at], ends[at]
            bounds = np.concatenate([[0], np.cumsum(ends - begins)])
            data = chunk.data[ranges(begins, ends - begins)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.ids[text]), pa.array((begins - chunk.offsets[text]).astype(np.int64)), pa.array(names),
                 pa.array(xxh64(chunk.data, begins, ends).view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])],
                ["doc_id", "start", "name", "content", "bytes"])
    return docs.select("doc_id", "text", "segments").mapInArrow(
        cut, "doc_id long, start long, name long, content long, bytes binary")


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols (0 to 256), by doubling ranks."""
    size, reach = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(reach, np.int64)])
    keys = np.zeros(size, np.int64)
    for at in range(reach):
        keys = keys << 9 | padded[at:at + size]
    while True:
        order = np.argsort(keys)
        if reach >= depth:
            return order
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0) + 1
        keys = ranks << 32
        keys[:size - reach] |= ranks[reach:]
        reach *= 2


def common_prefix_classes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, class of each): suffixes in one class share ``length`` symbols."""
    order = suffix_order(symbols, length)
    transform = symbols[order - 1].astype(np.int16)
    back = np.argsort(transform, kind="stable")  # row j extends row back[j] by one symbol to the left
    changes = np.r_[True, np.diff(transform[back]) != 0]
    interval = np.zeros(len(order), np.int32)
    for _ in range(length):
        # Two neighbours stay in one interval if they begin with the same symbol
        # and what follows it was in one interval.
        from_one = interval[back]
        split = changes.copy()
        split[1:] |= from_one[1:] != from_one[:-1]
        finer = np.cumsum(split, dtype=np.int32) - np.int32(1)
        if finer[-1] == interval[-1]:
            break
        interval = finer
    return order, interval


def joined(sizes: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all contents with a gap after each, starts, first byte and row of each window)."""
    starts = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int((sizes + 1).sum()), np.int64)
    symbols[ranges(starts, sizes)] = data.astype(np.int64) + 1
    return symbols, starts, ranges(starts, sizes - length + 1), np.repeat(np.arange(len(sizes)), sizes - length + 1)


def least_documents(first: np.ndarray, symbols: np.ndarray, windows: np.ndarray, owner: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document that has each window, given that of each content, and one
    window of each distinct kind."""
    order, interval = common_prefix_classes(symbols, length)
    # Only suffixes with a whole window inside their content count.
    document = np.full(len(symbols), np.iinfo(np.int64).max)
    document[windows] = first[owner]
    of_suffix = np.empty(len(symbols), np.int64)
    of_suffix[order] = interval
    least = np.minimum.reduceat(document[order], np.flatnonzero(np.diff(interval, prepend=-1)))
    return least[of_suffix[windows]], np.unique(of_suffix[windows], return_index=True)[1]


def runs_of(least: np.ndarray, starts: np.ndarray, windows: np.ndarray, owner: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(content, from, to, first): neighbouring windows with the same smallest document, joined."""
    runs = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
    stops = np.r_[runs[1:], len(least)]
    base = starts[owner[runs]]
    return owner[runs], windows[runs] - base, windows[stops - 1] - base + length, least[runs]


def window_hashes(symbols: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    return xxh64((symbols - (symbols > 0)).astype(np.uint8), windows, windows + length).view(np.int64)


def name_blocks(segments: DataFrame) -> DataFrame:
    """(name, blocks) for names with more than ``BLOCK_BYTES`` of segments."""
    size = F.sum(F.octet_length("bytes"))
    return (segments.groupBy("name").agg(F.ceil(size / BLOCK_BYTES).cast("int").alias("blocks"))
            .where("blocks > 1"))


def first_in_blocks(spark: SparkSession, contents: DataFrame, length: int, folder: str) -> DataFrame:
    """For each distinct content (name, block, content, bytes, first: its smallest doc_id) of
    names too large for one task: runs of windows and the smallest document that has them.

    Each block reports its distinct windows once, so a window that is everywhere
    makes one row a block; the smallest document of all blocks then goes back to them.
    """
    contents.write.option("compression", "zstd").parquet(f"{folder}/blocks")
    contents = spark.read.parquet(f"{folder}/blocks")

    def together(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return joined(rows.bytes.map(len).to_numpy(np.int64), np.frombuffer(b"".join(rows.bytes), np.uint8), length)

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        symbols, _, windows, owner = together(rows)
        least, distinct = least_documents(rows["first"].to_numpy(), symbols, windows, owner, length)
        return pd.DataFrame({"name": rows.name.iloc[0], "block": rows.block.iloc[0],
                             "window": window_hashes(symbols, windows[distinct], length), "first": least[distinct]})

    def judge(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        symbols, starts, windows, owner = together(rows)
        known = known.sort_values("window")
        at = np.searchsorted(known.window.to_numpy(), window_hashes(symbols, windows, length))
        row, begin, end, first = runs_of(known["first"].to_numpy()[at], starts, windows, owner, length)
        return pd.DataFrame({"content": rows.content.to_numpy()[row], "from": begin, "to": end, "first": first})
    (contents.groupBy("name", "block").applyInPandas(report, "name long, block int, window long, first long")
     .write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    known = windows.drop("first").join(windows.groupBy("window").agg(F.min("first").alias("first")), "window")
    return (contents.groupBy("name", "block").cogroup(known.groupBy("name", "block"))
            .applyInPandas(judge, "content long, from int, to int, first long"))


def content_runs(names: np.ndarray, first: np.ndarray, contents: pa.Array,
                 length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows, as ``runs_of`` gives them, in the order of the distinct contents.

    Windows with different names differ, so a content that is alone in its name has all
    its windows from its own smallest document; only the others need a transform.
    """
    _, which, held = np.unique(names, return_inverse=True, return_counts=True)
    alone, several = np.flatnonzero(held[which] == 1), np.flatnonzero(held[which] > 1)
    sizes = pc.binary_length(contents).to_numpy().astype(np.int64)
    found = [(alone, np.zeros(len(alone), np.int64), sizes[alone], first[alone])]
    if len(several):
        data, _ = text_bytes(contents.take(pa.array(several)))
        symbols, starts, windows, owner = joined(sizes[several], data, length)
        least, _ = least_documents(first[several], symbols, windows, owner, length)
        content, *runs = runs_of(least, starts, windows, owner, length)
        found.append((several[content], *runs))
    runs = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(runs[0], kind="stable")
    return tuple(x[order] for x in runs)


def repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop): where windows of the segments also begin in a smaller document.

    All segments with one name meet in one task, so none may have more than ``BLOCK_BYTES``.
    """
    def judge(rows: pa.Table) -> pa.RecordBatch:
        docs, start, content = (rows.column(name).to_numpy() for name in ("doc_id", "start", "content"))
        _, index, of_row = np.unique(content, return_index=True, return_inverse=True)
        first = np.full(len(index), np.iinfo(np.int64).max)
        np.minimum.at(first, of_row, docs)
        contents = rows.column("bytes").take(pa.array(index)).combine_chunks()
        run_owner, begin, end, least = content_runs(rows.column("name").to_numpy()[index], first, contents, length)
        # Every segment takes the runs of its content.
        runs = np.bincount(run_owner, minlength=len(index))
        row = np.repeat(np.arange(len(docs)), runs[of_row])
        run = ranges((np.cumsum(runs) - runs)[of_row], runs[of_row])
        later = least[run] < docs[row]
        row, run = row[later], run[later]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row]), pa.array(start[row] + begin[run]), pa.array(start[row] + end[run])],
            ["doc_id", "start", "stop"])

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held.column("bytes").nbytes > TRANSFORM_BYTES:
                names = held.column("name").to_numpy()
                last = int(np.searchsorted(names, names[-1]))
                if last:
                    yield judge(held.slice(0, last))
                    held = held.slice(last)
        if held is not None and held.num_rows:
            yield judge(held)
    return (segments.select("name", "content", "doc_id", "start", "bytes")
            .repartition("name").sortWithinPartitions("name")
            .mapInArrow(judged, "doc_id long, start long, stop long"))


def cut_spans(docs: DataFrame) -> DataFrame:
    """Remove ``spans`` of bytes (start, stop) from (doc_id, text, spans)."""
    def cut(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            data, offsets = text_bytes(batch.column(1))
            spans = batch.column(2).to_pylist()
            rows = []
            for doc, found, low, high in zip(batch.column(0).to_pylist(), spans, offsets[:-1], offsets[1:]):
                pieces, at, removed, merged = [], 0, 0, 0
                for span in sorted((s["start"], s["stop"]) for s in found or ()):
                    if not merged or span[0] > at:
                        pieces.append(data[low + at:low + span[0]].tobytes())
                        merged += 1
                        removed -= span[0]
                        removed += span[1]
                        at = span[1]
                    elif span[1] > at:
                        removed += span[1] - at
                        at = span[1]
                pieces.append(data[low + at:high].tobytes())
                rows.append((doc, int(high - low), removed, merged, b"".join(pieces)))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                [*[(n, pa.int64()) for n in names[:-1]], ("kept", pa.binary())]))
    return docs.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every byte covered by a window that also begins in a document with a smaller id.

    ``docs`` has doc_id (unique, not null) and text (null: empty), judged as
    UTF-8 bytes; windows never cross documents.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept, the remaining bytes.
    """
    docs = docs.select("doc_id", "text")
    parts = part_count(docs)
    folder = new_run_dir(spark, "repeats")
    shared_names(docs, length, parts).write.parquet(f"{folder}/names")
    numbers = (shared_segments(docs, spark.read.parquet(f"{folder}/names"), length, parts)
               .groupBy("doc_id").agg(F.collect_list("segment").alias("segments")))
    (segment_contents(docs.join(numbers, "doc_id"), length)
     .write.option("compression", "zstd").parquet(f"{folder}/segments"))
    found = spark.read.parquet(f"{folder}/segments")
    name_blocks(found).write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")
    repeated_spans(found.join(large, "name", "left_anti"), length).write.parquet(f"{folder}/spans")
    if not large.isEmpty():
        dealt = (found.join(large, "name").withColumn("block", F.expr("pmod(content, blocks)").cast("int"))
                 .groupBy("name", "content", "block")
                 .agg(F.min("doc_id").alias("first"), F.first("bytes").alias("bytes")))
        first = first_in_blocks(spark, dealt, length, folder)
        (found.join(large, "name", "left_semi").join(first, "content").where("first < doc_id")
         .select("doc_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))
         .write.mode("append").parquet(f"{folder}/spans"))
    spans = (spark.read.parquet(f"{folder}/spans").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return cut_spans(docs.join(spans, "doc_id", "left"))
