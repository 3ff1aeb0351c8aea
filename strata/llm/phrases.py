"""Find set phrases by set-oriented mining of sorted occurrence relations.

The relation of the first step lists the words of each piece of text in order, as
64-bit keys, and is stored.  Each step joins neighbours within a piece to phrases
one word longer, counts them, and semi-joins the relation with the frequent ones,
which leaves runs of frequent phrases; the next step reads only these.  The
semi-join uses a table of bits of fixed size: a phrase that it lets through by
chance is rare, so the next count drops what comes of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import WordHasher, chunks, find_words, lowering_table, mix, ranges
from strata.session import new_run_dir

BREAKS = bytes([*b".,;:!?", *range(0x0A, 0x0E)])
#: Marks the zero byte, which may be part of a word; it never occurs in UTF-8.
ZERO = 0xFF
#: Words that a task joins and counts at once.
HELD = 2_000_000
#: Size of the bit table of frequent phrases (16 MB), a power of two.
FILTER_BITS = 1 << 27


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (lang, text): the words of each piece, and each chunk's distinct words with text and count."""
    table, hasher, ends = lowering_table(bytes([0x20, 0x09]) + BREAKS), WordHasher(), np.zeros(256, bool)
    table[0], ends[list(BREAKS)] = ZERO, True
    names = ["words", "lang", "text", "n"]
    for chunk in chunks(batches):
        words = find_words(chunk, table)
        languages, code = np.unique(chunk.ids.astype(str), return_inverse=True)
        seeds = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "little") for x in languages], np.uint64)
        text = np.repeat(np.arange(len(chunk.ids)), np.diff(words.first))
        keys = mix(hasher(words) ^ seeds[code[text]])
        piece = np.cumsum(ends[chunk.data])[words.starts] + text
        heads = np.flatnonzero(np.diff(piece, prepend=-1))
        sizes = np.diff(heads, append=len(keys))
        long = sizes > 1
        yield pa.RecordBatch.from_arrays(
            [_lists(keys[np.repeat(long, sizes)], sizes[long]), *[pa.nulls(int(long.sum()), t) for t in (pa.string(), pa.string(), pa.int64())]],
            names)
        distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
        lengths = words.ends[first] - words.starts[first]
        data = words.lower[ranges(words.starts[first], lengths)]
        data[data == ZERO] = 0
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        strings = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([_lists(distinct, np.ones(len(distinct), np.int64)),
                                          pa.array(languages[code[text[first]]], pa.string()), strings, pa.array(n)], names)


def _phrases(words: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, where phrases of ``length`` neighbours in a list begin, and the phrases' keys."""
    sizes, flat = words.value_lengths().to_numpy(), words.flatten().to_numpy().view(np.uint64)
    starts = ranges(np.cumsum(sizes) - sizes, np.maximum(sizes - length + 1, 0))
    return flat, starts, _key([flat[starts + n] for n in range(length)])


def _key(words: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda key, word: mix(key * np.uint64(0x9E3779B97F4A7C15) + word), words)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Lists of words, some million words at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(batch.column(0).flatten())
        if size > HELD:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def _count(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _joined(batches):
        flat, starts, keys = _phrases(words, length)
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        columns = [flat[starts[first] + k].view(np.int64) for k in range(length)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n)], [*_names(length), "n"])


def _names(length: int) -> list[str]:
    return [f"word_{k}" for k in range(length)]


def count_phrases(relation: DataFrame, length: int, least: int) -> DataFrame:
    """(words, n): phrases of ``length`` words that the relation holds at least ``least`` times."""
    names = _names(length)
    counted = relation.mapInArrow(partial(_count, length), ", ".join(f"{c} long" for c in [*names, "n"]))
    return (counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(F.array(*names).alias("words"), "n"))


def _set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _joined(batches):
        if len(words):
            length = len(words[0])
            at = np.unique(_phrases(words, length)[2] & np.uint64(FILTER_BITS - 1))
            slots, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
            yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for the key of each frequent phrase; ``FILTER_BITS`` bits, however many phrases there are."""
    rows = (frequent.select("words").mapInArrow(_set_bits, "slot long, bits long")
            .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _frequent_runs(length: int, known: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _joined(batches):
        flat, starts, keys = _phrases(words, length)
        at = keys & np.uint64(FILTER_BITS - 1)
        # The last positions of a piece begin no phrase, so runs never cross pieces.
        frequent = np.zeros(len(flat) + 1, bool)
        frequent[starts] = known.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0
        edges = np.flatnonzero(np.diff(frequent, prepend=False))
        begins, sizes = edges[::2], edges[1::2] - edges[::2]
        begins, sizes = begins[sizes > 1], sizes[sizes > 1] + length - 1
        yield pa.RecordBatch.from_arrays([_lists(flat[ranges(begins, sizes)], sizes)], ["words"])


def weakest_cuts(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Score phrases (words, n) by their weakest cut into two ``shorter`` ones (words, lang, text, n).

    Adds lang, text, l and r (occurrences of both parts) and score, a million times
    n * n / (l * r) rounded down.  Ties go to the earliest cut.
    """
    left = shorter.select(F.col("words").alias("left"), "lang", F.col("text").alias("left_text"), F.col("n").alias("l"))
    right = shorter.select(F.col("words").alias("right"), F.col("text").alias("right_text"), F.col("n").alias("r"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("left", F.expr("slice(words, 1, cut)")).withColumn("right", F.expr("slice(words, cut + 1, size(words))"))
            .join(left, "left").join(right, "right"))
    scored = cuts.withColumn("score", F.expr(
        "1000000 * CAST(n AS DECIMAL(19,0)) * n DIV (CAST(l AS DECIMAL(19,0)) * r)"))
    best = scored.groupBy("words").agg(F.min(F.struct("score", "cut", "l", "r", "n", "lang", F.concat_ws(
        " ", "left_text", "right_text").alias("text"))).alias("best"))
    return best.select("words", *[f"best.{c}" for c in ("lang", "text", "n", "l", "r", "score")])


def mine_phrases(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10,
                 absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by how much oftener their parts meet than by chance.

    ``docs`` has lang (null: und) and text (null: empty); other columns are ignored,
    repeated rows count again.  Texts are split at ``.,;:!?`` and line ends, and at
    spaces and tabs into words; A-Z are lowered.  Candidates have 2 to ``longest``
    words and ``least`` occurrences.  One that lies inside a longer candidate with
    ``absorbed`` percent of its occurrences is dropped.

    Returns lang, rank, phrase, a (occurrences), l and r (those of the parts at the
    weakest cut), n (words of the language) and score, as in ``weakest_cuts``.  Ties
    go to more occurrences, then to the smaller phrase in bytes.
    """
    folder = new_run_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").option("parquet.dictionary.page.size", 8 << 20).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _occurrences, "words array<long>, lang string, text string, n long"), "occurrences")
    relation, vocabulary = found.where("n IS NULL").select("words"), found.where("n IS NOT NULL")
    languages = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    words = vocabulary.groupBy("words").agg(F.first("lang").alias("lang"), F.first("text").alias("text"), F.sum("n").alias("n"))
    shorter = stored(words.where(F.col("n") >= least), "words")
    levels = []
    for length in range(2, longest + 1):
        frequent = stored(count_phrases(relation, length, least), f"frequent-{length}")
        levels.append(stored(weakest_cuts(frequent, shorter), f"scored-{length}"))
        if length < longest:
            known = spark.sparkContext.broadcast(phrase_filter(frequent))
            relation = stored(relation.mapInArrow(partial(_frequent_runs, length, known), "words array<long>"), f"runs-{length}")
            shorter = shorter.unionByName(levels[-1].select("words", "lang", "text", "n"))
    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # Phrases longer by more than a word are no oftener than those between.
            parts = longer.select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"),
                                                    F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n")
            around = parts.groupBy("words").agg(F.max("n").alias("around"))
            level = (level.join(around, "words", "left")
                     .where(f"around IS NULL OR 100 * around < {absorbed} * n").drop("around"))
        kept.append(level)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "text")
    best = reduce(DataFrame.unionByName, kept).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")
