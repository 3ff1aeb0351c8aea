"""A quality classifier by importance resampling.

Two generative models over hashed words and word pairs, one of target texts and
one of the whole corpus, give every passage the log ratio of its probabilities.
A document weighs as much as its worst passage, so a few bad words count in a long
text as in a short one; what a minimum over more passages loses by chance is given
back.  The sample is drawn without replacement by adding Gumbel noise to the log
weights and taking the k largest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import (PUNCTUATION, SPACES, Chunk, WordHasher, chunks, find_words,
                             lowering_table, mix, ranges)
from strata.session import new_run_dir

#: Words and word pairs have 2^20 buckets each.
BUCKET_BITS = 21
#: Buckets that travel to the driver together, as one array.
PIECE_BITS = 12
PASSAGE_WORDS = 8
#: Labelled documents that the target model is fitted on at most, chosen by a hash of their id.
MOST_LABELS = 200_000
#: Standard deviations by which a count must differ from the expected one to speak.
SIGNIFICANT = 3


def hashed_ngrams(chunk: Chunk, hasher: WordHasher) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets of words, of the pairs that they end, first word of each text) for words
    with and without their punctuation; a text's first word forms a pair with its start."""
    found, half = [], np.int64(1 << BUCKET_BITS - 1)
    for salt, separators in enumerate((SPACES, PUNCTUATION)):
        words = find_words(chunk, lowering_table(separators))
        keys = hasher(words) + np.uint64(12345 * salt)
        before = np.concatenate([np.zeros(1, np.uint64), keys])[:len(keys)]
        before[words.first[:-1][np.diff(words.first) > 0]] = 0
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + keys)
        keys, pairs = ((x >> np.uint64(65 - BUCKET_BITS)).astype(np.int64) for x in (keys, pairs))
        found.append((keys, pairs + half, words.first))
    return found


def worst_passages(ratios: np.ndarray, chunk: Chunk, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The lowest sum of log ratios over the passages of each text, 0 without words; its words."""
    worst, n_words = np.full(len(chunk.ids), np.inf), np.zeros(len(chunk.ids), np.int64)
    for words, pairs, first in hashed_ngrams(chunk, hasher):
        sums = np.concatenate([[0.0], np.cumsum(ratios[words] + ratios[pairs], dtype=np.float64)])
        sizes = np.diff(first)
        n_words = np.maximum(n_words, sizes)
        some = np.flatnonzero(sizes)
        if not len(some):
            continue
        count = np.maximum(sizes[some] - PASSAGE_WORDS + 1, 1)
        begin = ranges(first[some], count)
        passages = sums[np.minimum(begin + PASSAGE_WORDS, np.repeat(first[some + 1], count))] - sums[begin]
        worst[some] = np.minimum(worst[some], np.minimum.reduceat(passages, np.cumsum(count) - count))
    return np.where(np.isinf(worst), 0.0, worst), n_words


def fit_ratio(docs: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log of the target model's over the raw model's probability, for each bucket.

    The raw model counts all documents, the target model those that ``labels``
    (doc_id, is_target) marks.  A word counts once for each document, so repetition
    does not drown others.  Targets are compared with the count expected of as much
    raw text, and differences that chance explains say nothing: a rare word is neutral,
    a common one that targets lack speaks against a document.  The driver receives two
    4-byte numbers a bucket.
    """
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            target = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(target))), batch.column(1)], ["row", "text"])
            for chunk in chunks([rows], 2 << 20):
                for words, pairs, first in hashed_ngrams(chunk, hasher):
                    row = np.repeat(chunk.ids, np.diff(first)) << BUCKET_BITS
                    for buckets in (words, pairs):
                        once = np.unique(row | buckets)
                        bucket, good = once & ((1 << BUCKET_BITS) - 1), target[once >> BUCKET_BITS]
                        total[0] += np.bincount(bucket[good], minlength=total.shape[1])
                        total[1] += np.bincount(bucket, minlength=total.shape[1])
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                                         ["bucket", "target", "raw"])
    targets = labels.where("is_target").select("doc_id", "is_target")
    marked = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))

    def dense(piece: pa.Table) -> pa.Table:
        bucket = piece["bucket"].to_numpy()
        both = np.zeros((2, 1 << PIECE_BITS), np.float32)
        both[:, bucket & (both.shape[1] - 1)] = piece["target"].to_numpy(), piece["raw"].to_numpy()
        return pa.table({"piece": [int(bucket[0]) >> PIECE_BITS], "counts": [both.tobytes()]})
    pieces = (marked.mapInArrow(counts, "bucket long, target long, raw long").groupBy("bucket")
              .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
              .groupBy(F.shiftright("bucket", PIECE_BITS)).applyInArrow(dense, "piece long, counts binary").collect())
    found = np.zeros((2, 1 << BUCKET_BITS - PIECE_BITS, 1 << PIECE_BITS), np.float32)
    for piece in pieces:
        found[:, piece.piece] = np.frombuffer(piece.counts, np.float32).reshape(2, -1)
    target, raw = found.reshape(2, -1)
    expected = raw * np.float32(target.sum(dtype=np.float64) / max(raw.sum(dtype=np.float64), 1.0))
    ratios = np.log(target + np.float32(smoothing)) - np.log(expected + np.float32(smoothing))
    return np.where(np.abs(target - expected) > SIGNIFICANT * np.sqrt(expected + 1), ratios, np.float32(0))


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, worst, n_words); a text without words weighs 0, as nothing speaks against it."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for chunk in chunks(batches, 2 << 20):
            worst, n_words = worst_passages(sent.value, chunk, hasher)
            yield pa.RecordBatch.from_arrays([pa.array(chunk.ids.astype(np.int64)), pa.array(worst), pa.array(n_words)],
                                             ["doc_id", "worst", "n_words"])
    return docs.select("doc_id", "text").mapInArrow(weights, "doc_id long, worst double, n_words long")


def length_slope(worst: np.ndarray, n_words: np.ndarray) -> float:
    """By how much the worst passage of good texts falls when log(1 + words) grows by one."""
    x = np.log1p(n_words)
    spread = ((x - x.mean()) ** 2).sum() if len(x) else 0.0
    return min(float(((x - x.mean()) * worst).sum() / spread), 0.0) if spread else 0.0


def dividing_level(good: np.ndarray, bad: np.ndarray) -> float:
    """The level that puts the fewest ``good`` weights below and ``bad`` ones above it; the
    middle of the widest gap if several do, and the lowest good weight if none is bad."""
    values = np.unique(np.concatenate([good, bad]))
    errors = (np.searchsorted(np.sort(good), values, "left")
              + len(bad) - np.searchsorted(np.sort(bad), values, "left"))
    below = np.concatenate([values[:1], values[:-1]])
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax((values - below)[best])]
    return float((values[at] + below[at]) / 2)


def kth_largest(rows: DataFrame, column: str, k: int, most: int = 100_000) -> float:
    """The ``k``-th largest finite value, found by counting in ever narrower bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / 4096
        bins = sorted(inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(4095)).alias("bin"))
                      .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                      .collect(), reverse=True)
        for part in bins:
            if k <= part.n:
                break
            k -= part.n
        low, high = part.low, part.high
        if part.n <= most:
            values = rows.where(F.col(column).between(low, high)).select(column).toPandas()[column]
            return float(np.sort(values)[-k])
    return low


def resample(spark: SparkSession, docs: DataFrame, labels: DataFrame,
             noise: float = 0.05, seed: int = 1) -> DataFrame:
    """Draw the documents (unique, non-null doc_id; text) that resemble the target.

    ``labels`` has doc_id and is_target (null labels are ignored).  k is the number
    of documents above the level that best divides the targets from the others in a
    held-out quarter of the labels; ``noise`` scales the Gumbel noise on the log
    weights.  Returns doc_id, log_weight and draw (the noisy weight) of the
    drawn documents; all of them if there are no labelled targets.
    """
    labels = (labels.where("doc_id IS NOT NULL AND is_target IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS))
    folder = new_run_dir(spark, "importance")
    labels.write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0 ** 53)
    # The target model knows the texts it was fitted on too well to judge the level by them.
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0
    weigh(docs, fit_ratio(docs, labels.where(~held_out))).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    judged = weights.join(F.broadcast(labels.where(held_out)), "doc_id").select("worst", "n_words", "is_target").toPandas()
    worst, n_words = judged.worst.to_numpy(np.float64), judged.n_words.to_numpy(np.float64)
    good = judged.is_target.to_numpy(bool)
    slope = length_slope(worst[good], n_words[good])
    weights = weights.select("doc_id", (F.col("worst") - slope * F.log1p("n_words")).alias("log_weight"))
    weights = weights.withColumn("draw", F.col("log_weight") - noise * F.log(-F.log(uniform)))
    if not good.any():
        return weights
    even = worst - slope * np.log1p(n_words)
    k = weights.where(F.col("log_weight") >= dividing_level(even[good], even[~good])).count()
    return weights.where(F.col("draw") >= kth_largest(weights, "draw", k))
