"""Pack tokenised texts into sequences of fixed length with little padding.

The plan works on how many pieces have each length, at most ``capacity`` numbers
whatever the corpus: the longest piece's gap is looked up among single lengths,
sums of two and sums of three, and as many sequences as the counts allow are
filled exactly.  What no combination fills is packed best-fit.  Pieces are then
numbered within their length and take the places planned for those numbers.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, number long"


def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of a rank file; ``END_OF_TEXT`` has the id after all ranks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> array:
    return array("I", tokenizer.encode(text, allowed_special="all") if END_OF_TEXT in text else tokenizer.encode_ordinary(text))


def tokenized_pieces(docs: DataFrame, rank_file: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise (doc_id, text), end each text with id 0 and cut those over ``capacity``.

    All pieces of a cut text are full but the first.  ``number`` counts equal
    lengths within a ``block`` of rows.  ``rank_file`` is read on the driver.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(ranks.value)
        block = TaskContext.get().partitionId() << 32
        for frame in frames:
            rows = []
            for doc, text in zip(frame.doc_id, frame.text):
                ids = token_ids(tokenizer, text or "")
                ids.append(0)
                start = 0
                for k, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    part = ids[start:stop]
                    rows.append((doc, k, start, stop - start, zlib.crc32(part.tobytes()), block)
                                + ((part.tolist(),) if keep_ids else ()))
                    start = stop
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "block"]
                                 + ["ids"] * keep_ids)
            found.insert(6, "number", found.groupby("length").cumcount())
            block += 1
            yield found
    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES + ", ids array<int>" * keep_ids)


@dataclass
class Pattern:
    """``copies`` sequences that each hold pieces of these lengths, in this order."""
    lengths: tuple[int, ...]
    copies: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that use up all ``counts`` (length to number of pieces)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns, open_gaps = [], []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            fill = exact_fill(left, capacity - longest)
            left[longest] += 1
            if fill is None:
                # No combination fills the gap: these wait for the best fit.
                open_gaps.append((longest, int(left[longest])))
                left[longest] = 0
                break
            patterns.append(_take(left, (longest, *fill)))
    waiting = np.zeros(capacity + 1, np.int64)
    for length, count in open_gaps:
        waiting[length] = count
    while waiting.any():
        lengths, gap = [], capacity
        while len(fits := np.flatnonzero(waiting[:gap + 1] - np.bincount(lengths, minlength=gap + 1)[:gap + 1] > 0)):
            lengths.append(int(fits[-1]))
            gap -= lengths[-1]
        patterns.append(_take(waiting, tuple(lengths)))
    return patterns


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """Up to three available lengths that add up to ``gap``, the longest possible first."""
    if gap == 0 or left[gap]:
        return (gap,) * (gap > 0)
    if pair := _pair(left, gap):
        return pair
    for third in np.flatnonzero(left[1:gap - 1])[::-1] + 1:
        left[third] -= 1
        pair = _pair(left, gap - int(third))
        left[third] += 1
        if pair:
            return int(third), *pair
    return None


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    both = np.flatnonzero((left[1:total] > 0) & (left[total - 1:0:-1] > 0)) + 1
    if total % 2 == 0 and total and left[total // 2] < 2:
        both = both[both != total // 2]
    return (int(both[-1]), total - int(both[-1])) if len(both) else None


def _take(left: np.ndarray, lengths: tuple[int, ...]) -> Pattern:
    each, times = np.unique(lengths, return_counts=True)
    copies = int((left[each] // times).min())
    left[each] -= copies * times
    return Pattern(lengths, copies)


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first number, past the last, first sequence, offset)."""
    used: dict[int, int] = {}
    found, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            first = used.get(length, 0)
            used[length] = first + pattern.copies
            found.append((length, first, used[length], sequence, offset))
            offset += length
        sequence += pattern.copies
    return found


def pack_documents(spark: SparkSession, docs: DataFrame, rank_file: str | None = None,
                   capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Give every piece of every document (doc_id, text) a sequence and an offset in it.

    Null and empty texts are the end id alone.  Repeated doc_ids are separate
    documents.  ``rank_file`` defaults to byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and, if
    kept, the ids.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_run_dir(spark, "packing")
    tokenized_pieces(docs, rank_file, capacity, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_block.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(places(plan_sequences(counts, capacity)) or [(0, 0, 0, 0, 0)],
                                 "length long, first long, stop long, sequence long, offset long")
    numbered = (pieces.join(shifts, ["length", "block"])
                .withColumn("number", F.col("number") + F.col("shift")))
    return (numbered.join(F.broadcast(plan), "length").where("number >= first AND number < stop")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
                    "offset", *["ids"] * keep_ids))
