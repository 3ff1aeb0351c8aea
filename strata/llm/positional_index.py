"""Benchmark decontamination with a positional inverted index of the corpus.

The index is dealt out by document: every shard is one row of a table and lists,
for each term of its documents, the sorted word positions (postings).  A phrase
is found by taking the postings of its rarest term in the shard and keeping the
positions that the other terms' postings, shifted by their offset in the phrase,
contain too.  No term's postings ever meet in one task, so very frequent words
cost no more than others, and a shard's size is bounded by its text.

Terms are 64-bit word hashes.  Null, empty and word-less texts have no postings;
null or word-less items match nothing.  Repeated documents each get their row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import (PUNCTUATION, Chunk, WordHasher, chunks, find_words, lowering_table,
                             ranges)
from strata.session import new_run_dir

#: Text in one shard.  A row of the index is about twice as large, in Python and in Spark.
SHARD_BYTES = 4 << 20
PHRASE_BLOCK = 200_000
INDEX_SCHEMA = "doc_ids binary, doc_starts binary, terms binary, counts binary, postings binary"
HIT_SCHEMA = "doc_id long, items array<long>, spans array<struct<start: long, stop: long>>"


def build_index(docs: DataFrame, separators: bytes = PUNCTUATION) -> DataFrame:
    """Index all words of ``docs`` (doc_id, text); one row per shard of whole texts."""
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = lowering_table(separators), WordHasher()
        for chunk in chunks(batches, SHARD_BYTES):
            first, terms = _shard_terms(chunk, table, hasher)
            order = np.argsort(terms, kind="stable")
            ordered = terms[order]
            heads = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
            counts = np.diff(heads, append=len(ordered))
            columns = [chunk.ids.astype(np.int64), first.astype(np.int64), ordered[heads],
                       counts.astype(np.uint32), order.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes()], pa.binary()) for x in columns],
                ["doc_ids", "doc_starts", "terms", "counts", "postings"])
    return docs.select("doc_id", "text").mapInArrow(shards, INDEX_SCHEMA)


def _shard_terms(chunk: Chunk, table: np.ndarray, hasher: WordHasher):
    """Hash a shard's words in small runs of texts, which keeps the work in cache."""
    firsts, terms, done, row = [np.zeros(1, np.int64)], [], 0, 0
    while row < len(chunk.ids):
        end = max(row + 1, int(np.searchsorted(chunk.offsets, chunk.offsets[row] + (1 << 20),
                                               "right")) - 1)
        low, high = chunk.offsets[row], chunk.offsets[end]
        words = find_words(Chunk(chunk.ids[row:end], chunk.data[low:high],
                                 chunk.offsets[row:end + 1] - low), table)
        terms.append(hasher(words))
        firsts.append(words.first[1:] + done)
        done, row = done + len(words.starts), end
    return np.concatenate(firsts), np.concatenate(terms)


def phrase_blocks(items: DataFrame, window: int, separators: bytes = PUNCTUATION,
                  block: int = PHRASE_BLOCK) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The items' windows of ``window`` words, at most about ``block`` at a time.

    ``items`` has (item_no, text); a shorter item is one window.  A block is a
    list of (item numbers, matrix of terms), one for each phrase length.
    """
    table, hasher = lowering_table(separators), WordHasher()
    found: dict[int, list] = {}
    held = 0
    for row in items.select("item_no", "text").toLocalIterator():
        batch = pa.RecordBatch.from_pydict({"i": [row.item_no], "t": pa.array([row.text], pa.string())})
        terms = hasher(find_words(next(chunks([batch])), table))
        if not len(terms):
            continue
        size = min(window, len(terms))
        phrases = np.unique(np.lib.stride_tricks.sliding_window_view(terms, size), axis=0)
        found.setdefault(size, []).append((np.full(len(phrases), row.item_no), phrases))
        held += len(phrases)
        if held >= block:
            yield [tuple(map(np.concatenate, zip(*x))) for x in found.values()]
            found, held = {}, 0
    if found:
        yield [tuple(map(np.concatenate, zip(*x))) for x in found.values()]


class Shard:
    """One row of the index, opened for searching."""

    def __init__(self, row) -> None:
        self.doc_ids = np.frombuffer(row.doc_ids, np.int64)
        self.doc_starts = np.frombuffer(row.doc_starts, np.int64)
        self.terms = np.frombuffer(row.terms, np.uint64)
        self.counts = np.frombuffer(row.counts, np.uint32).astype(np.int64)
        self.heads = np.cumsum(self.counts) - self.counts
        self.postings = np.frombuffer(row.postings, np.uint32).astype(np.int64)
        self.size = len(self.postings)
        # Sorted (term, position) pairs: a term's postings can be searched in place.
        self.keys = np.repeat(np.arange(len(self.terms)) * (2 * self.size), self.counts) + self.postings

    def search(self, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` that occur, and the word positions where they begin.

        With ``slop``, each term may stand up to so many words from its place
        relative to the phrase's rarest term (a proximity match).
        """
        if not self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        which = np.flatnonzero((self.terms[at] == phrases).all(axis=1))
        at = at[which]
        by_count = np.argsort(self.counts[at], axis=1, kind="stable")
        rows, begins = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in range(phrases.shape[1] if len(which) else 0):
            offset = by_count[:, k]
            term = at[np.arange(len(at)), offset]
            if k == 0:
                rows = np.repeat(np.arange(len(at)), self.counts[term])
                begins = self.postings[ranges(self.heads[term], self.counts[term])] - offset[rows]
                keep = (begins >= -slop) & (begins + phrases.shape[1] <= self.size + slop)
            else:
                own = term[rows] * (2 * self.size)
                wanted = own + begins + offset[rows]
                near = np.minimum(np.searchsorted(self.keys, np.maximum(wanted - slop, own)), self.size - 1)
                keep = (np.abs(self.keys[near] - wanted) <= slop) & (self.keys[near] < own + self.size)
            rows, begins = rows[keep], begins[keep]
        begins = np.clip(begins, 0, self.size - 1)
        last = np.minimum(begins + phrases.shape[1], self.size) - 1
        inside = self.document(begins) == self.document(last)
        return which[rows[inside]], begins[inside]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1


def search_index(index: DataFrame, block: list[tuple[np.ndarray, np.ndarray]],
                 slop: int = 0) -> DataFrame:
    """Documents with a match: the item numbers, and merged spans of word numbers."""
    sent = index.sparkSession.sparkContext.broadcast(block)

    def hits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield from _shard_hits(Shard(row), sent.value, slop)
    return index.mapInPandas(hits, HIT_SCHEMA)


def _shard_hits(shard: Shard, block, slop: int) -> Iterator[pd.DataFrame]:
    items, begins, stops = [], [], []
    for numbers, phrases in block:
        which, at = shard.search(phrases, slop)
        items.append(numbers[which])
        begins.append(at)
        stops.append(at + phrases.shape[1])
    items, begins, stops = map(np.concatenate, (items, begins, stops))
    if not len(items):
        return
    docs = shard.document(begins)
    stops = np.minimum(stops, shard.doc_starts[docs + 1])
    pairs = np.unique(np.stack([docs, items]), axis=1)
    order = np.lexsort((begins, docs))
    docs, begins, stops = docs[order], begins[order], np.maximum.accumulate(stops[order])
    fresh = np.flatnonzero(np.r_[True, (begins[1:] > stops[:-1]) | (docs[1:] != docs[:-1])])
    spans = np.stack([begins[fresh], np.r_[stops[fresh[1:] - 1], stops[-1]]], axis=1)
    spans -= shard.doc_starts[docs[fresh]][:, None]
    found = np.unique(docs)
    yield pd.DataFrame({
        "doc_id": shard.doc_ids[found],
        "items": np.split(pairs[1], np.searchsorted(pairs[0], found[1:])),
        "spans": [[{"start": int(a), "stop": int(b)} for a, b in part]
                  for part in np.split(spans, np.searchsorted(docs[fresh], found[1:]))]})


def document_lengths(index: DataFrame) -> DataFrame:
    """Words of every indexed document: (doc_id, n_words)."""
    def lengths(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, starts in zip(frame.doc_ids, frame.doc_starts):
                yield pd.DataFrame({"doc_id": np.frombuffer(ids, np.int64),
                                    "n_words": np.diff(np.frombuffer(starts, np.int64))})
    return index.select("doc_ids", "doc_starts").mapInPandas(lengths, "doc_id long, n_words long")


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  one_in: int = 20) -> DataFrame:
    """Judge every document by the share of its words inside benchmark windows.

    ``docs`` has unique, non-null doc_id and text; ``benchmark`` item_id and text.
    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    item_ids (sorted strings) and contaminated (at least one word in ``one_in`` is
    hit).  Items that share an id count once.
    """
    folder = new_run_dir(spark, "positional-index")
    build_index(docs).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    benchmark.select("item_id", "text", F.monotonically_increasing_id().alias("item_no")) \
        .write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    hits = None
    for block in phrase_blocks(items, window):
        part = search_index(index, block)
        hits = part if hits is None else hits.unionByName(part)
    lengths = document_lengths(index)
    if hits is None:
        hits = spark.createDataFrame([], HIT_SCHEMA)
    names = (hits.select("doc_id", F.explode("items").alias("item_no"))
             .join(items.select("item_no", "item_id"), "item_no")
             .groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    covered = (hits.groupBy("doc_id")
               .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
               .select("doc_id", _union_length("spans").alias("n_hit")))
    return (lengths.join(covered, "doc_id", "left").join(names, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated",
                        (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))))


def _union_length(spans: str):
    """Words covered by sorted spans that may overlap."""
    return F.expr(f"""aggregate({spans}, struct(0L AS n, 0L AS stop),
        (a, s) -> struct(a.n + greatest(s.stop - greatest(s.start, a.stop), 0L) AS n,
                         greatest(a.stop, s.stop) AS stop), a -> a.n)""")
