"""Katz backoff language model over words, counted and evaluated in partitions.

Every word has counts of its own.  Frequent words form a vocabulary, whose size is
bounded by their share of all tokens and which every task knows.  Pairs of them are
kept in a table dealt out by pair, so no context or word, however frequent, gathers
in one task.  All other pairs are kept with their rare word (the first, if both are
rare), so that what is known about it lies in one part of the table.  Tokens travel
as sorted, packed runs of pairs to the part of the table that holds them.

    p(w | h) = d(c) c(h, w) / c(h)       if the pair was seen
             = alpha(h) p(w)             otherwise

with Good-Turing discounts d, and alpha chosen so that p(. | h) adds up to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packed import PACKED, deal, pack, packed_rows, part_count, unpack
from strata.llm.text import SPACES, Chunk, WordHasher, chunks, find_words, lowering_table, mix
from strata.session import new_run_dir

#: A word with at least 2^-20 of all tokens is in the vocabulary.
VOCABULARY_BITS = 20
#: Added to the symbol of a word that stands before a rare one, not after it.
BEFORE = 2 << VOCABULARY_BITS
#: Counts above this are not discounted.
RELIABLE = 5
END = np.uint64(1)
_FLUSH = 1_000_000
#: Added to counts by the additive unigram model.
SMOOTHING = 0.1


def tokens(chunk: Chunk, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and the text that each belongs to."""
    table = lowering_table(SPACES)
    table[0] = 1  # no separator
    words = find_words(chunk, table)
    hashes = np.insert(hasher(words), words.first[1:], END)
    return hashes, np.repeat(np.arange(len(chunk.ids)), np.diff(words.first) + 1)


def training_rows(chunk: Chunk) -> np.ndarray:
    return ~chunk.rows.column(2).to_numpy(zero_copy_only=False).astype(bool)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over the training texts of (doc_id, text, held_out)."""
    def counted(words: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(words), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(), []
        for chunk in chunks(batches, 2 << 20):
            hashes, text = tokens(chunk, hasher)
            held.append(hashes[training_rows(chunk)[text]])
            if sum(map(len, held)) > _FLUSH:
                yield counted(held)
                held = []
        if held:
            yield counted(held)
    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def discounts(types: np.ndarray) -> np.ndarray:
    """Katz's Good-Turing discount for counts 0 to ``RELIABLE`` from ``types[r]``, how
    many events were seen r times; absolute discounting where that is undefined."""
    r = np.arange(1, RELIABLE + 1)
    with np.errstate(all="ignore"):
        common = (RELIABLE + 1) * types[RELIABLE + 1] / types[1]
        found = ((r + 1) * types[2:RELIABLE + 2] / (r * types[1:RELIABLE + 1]) - common) / (1 - common)
    valid = np.isfinite(found) & (found > 0) & (found < 1)
    return np.concatenate([[1.0], np.where(valid, found, (r - 0.5) / r)])


def discounted(counts: np.ndarray, d: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= RELIABLE, d[np.minimum(counts, RELIABLE).astype(np.int64)], 1.0)


@dataclass
class Unigrams:
    """Unigram model; symbol 0 stands for all rare words, symbol i for ``words[i - 1]``."""
    total: int
    distinct: int
    discount: np.ndarray
    unseen: float           # probability of any word not seen in training
    scale: float            # makes room for it
    words: np.ndarray       # sorted hashes of the vocabulary, which always has ``END``
    counts: np.ndarray      # by symbol
    probabilities: np.ndarray

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def of_counts(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words seen so often."""
        return np.where(counts > 0, self.scale * discounted(counts, self.discount) / max(self.total, 1), self.unseen)


def fit_unigrams(words: DataFrame, vocabulary: int = 1 << VOCABULARY_BITS) -> Unigrams:
    """The model of (word, n); words with a share of 1 / ``vocabulary`` or more get symbols."""
    sums = words.agg(F.sum("n"), F.count("*"), *[F.count_if(F.col("n") == r) for r in range(1, RELIABLE + 2)]).first()
    total, distinct = sums[0] or 0, sums[1]
    types = np.array([0, *sums[2:]], np.float64)
    d = discounts(types)
    r = np.arange(RELIABLE + 1)
    left = float((types[:RELIABLE + 1] * r * (1 - d)).sum() / max(total, 1))
    unseen = max(left, 1 / (total + 1))
    scale = (1 - unseen) / (1 - left) if left < 1 else 0.0
    frequent = words.where((F.col("n") >= max(total // vocabulary, 1)) | (F.col("word") == int(END))).toPandas()
    hashes, counts = frequent.word.to_numpy(np.int64).view(np.uint64), frequent.n.to_numpy(np.int64)
    if END not in hashes:
        hashes, counts = np.append(hashes, END), np.append(counts, 0)
    order = np.argsort(hashes)
    counts = counts[order]
    model = Unigrams(total, distinct, d, unseen, scale, hashes[order],
                     np.concatenate([[total - counts.sum()], counts]), np.zeros(0))
    known = model.of_counts(counts)
    model.probabilities = np.concatenate([[max(1 - known.sum(), 1e-300)], known])
    return model


@dataclass
class Pairs:
    """The tokens of some texts, each with the word before it; a text's first is after ``END``."""
    symbols: np.ndarray      # of all tokens
    text: np.ndarray         # that they belong to
    common: np.ndarray       # pairs of frequent words: both symbols in one number, and the text
    rare: np.ndarray         # other pairs: rare word, partner and text


def find_pairs(chunk: Chunk, hasher: WordHasher, unigrams: Unigrams) -> Pairs:
    """A rare word's partner is the symbol or, if rare too, the hash of the word after it, or
    ``BEFORE`` and the symbol of the word before it.  Two rare words give a row for each."""
    hashes, text = tokens(chunk, hasher)
    symbols = unigrams.symbols(hashes)
    before = np.concatenate([[END], hashes[:-1]])
    context = np.concatenate([unigrams.symbols(before[:1]), symbols[:-1]])
    common = np.flatnonzero((context > 0) & (symbols > 0))
    after, rare = np.flatnonzero(context == 0), np.flatnonzero(symbols == 0)
    following = np.where(symbols[after] > 0, symbols[after], hashes[after].view(np.int64))
    return Pairs(symbols, text,
                 np.stack([(context[common] << (VOCABULARY_BITS + 1)) | symbols[common], text[common]]),
                 np.stack([np.concatenate([before[after], hashes[rare]]).view(np.int64),
                           np.concatenate([following, BEFORE + context[rare]]),
                           np.concatenate([text[after], text[rare]])]))


def is_before(partner: np.ndarray) -> np.ndarray:
    return (partner >= BEFORE) & (partner < 2 * BEFORE)


def is_rare(partner: np.ndarray) -> np.ndarray:
    return partner.view(np.uint64) >= 2 * BEFORE


def add_pairs(word: np.ndarray, partner: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words, and partners with the sums of ``n`` for equal pairs."""
    order = np.lexsort((partner, word))
    word, partner = word[order], partner[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (partner[1:] != partner[:-1])
    heads = np.flatnonzero(new)
    return word[heads], np.stack([partner[heads], np.add.reduceat(n[order], heads) if len(heads) else heads])


def add_contexts(context: np.ndarray, counts: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Of pairs sorted by context, for each: the context, pairs seen once to six times, tokens
    of more frequent pairs and the sum of ``word``, the words' unigram probabilities."""
    if not len(context):
        return np.zeros((0, RELIABLE + 4))
    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    sums = [context[first]] + [np.add.reduceat((counts == r).astype(float), first) for r in range(1, RELIABLE + 2)]
    sums += [np.add.reduceat(np.where(counts > RELIABLE, counts, 0.0), first), np.add.reduceat(word, first)]
    return np.stack(sums, axis=1)


def count_bigrams(docs: DataFrame, unigrams: Unigrams, parts: int) -> DataFrame:
    """The table of pairs, packed by part: kind 0 holds those of frequent words, kind 1 those
    of rare words.  ``contexts`` holds rows of ``add_contexts`` for frequent words, and for
    symbol 0 the number of pairs seen once to six times after any rare word."""
    sent = docs.sparkSession.sparkContext.broadcast(vars(unigrams))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model, common, rare = WordHasher(), Unigrams(**sent.value), [], []

        def counted() -> Iterator[pa.RecordBatch]:
            yield packed_rows(*np.unique(np.concatenate(common), return_counts=True), parts, 0, b"")
            word, partner = np.concatenate(rare, axis=1)
            yield packed_rows(*add_pairs(word, partner, np.ones(len(word), np.int64)), parts, 1, b"")
        for chunk in chunks(batches, 2 << 20):
            found, trained = find_pairs(chunk, hasher, model), training_rows(chunk)
            common.append(found.common[0, trained[found.common[1]]])
            # After another rare word, the pair is counted with that one.
            rare.append(found.rare[:2, trained[found.rare[2]] & (found.rare[1] != BEFORE)])
            if sum(map(len, common)) + sum(x.shape[1] for x in rare) > _FLUSH:
                yield from counted()
                common, rare = [], []
        if common:
            yield from counted()

    def common_pairs(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[heads], np.add.reduceat(counts, heads)
        word = sent.value["probabilities"][keys & (BEFORE - 1)]
        return keys, counts, add_contexts(keys >> (VOCABULARY_BITS + 1), counts, word)

    def rare_pairs(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, others = add_pairs(np.concatenate([w for w, _ in held]),
                                 *np.concatenate([x.reshape(2, -1) for _, x in held], axis=1))
        partner, n = others
        before = is_before(partner)
        # Every token has one after it, so these pairs tell how often a word was seen.
        _, of = np.unique(word, return_inverse=True)
        seen = np.bincount(of, np.where(before, 0, n))[of]
        order = np.flatnonzero(before)[np.argsort(partner[before])]
        contexts = add_contexts(partner[order] - BEFORE, n[order], Unigrams(**sent.value).of_counts(seen[order]))
        after = np.zeros((~before).sum())
        return word, others, np.concatenate([contexts, add_contexts(after, n[~before], after)])

    def merge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [], []
        for frame in frames:
            for row in frame.itertuples(index=False):
                held[row.kind].append((unpack(row.keys), unpack(row.extra)))
        for kind, add in enumerate([common_pairs, rare_pairs]):
            if not held[kind]:
                continue
            keys, extra, contexts = add(held[kind])
            held[kind].clear()
            part = deal(keys, parts)
            for p in np.unique(part):
                yield pd.DataFrame({"part": [p], "kind": [kind], "keys": [pack(keys[part == p])],
                                    "extra": [pack(extra[..., part == p])], "contexts": [contexts.tobytes()]})
                contexts = contexts[:0]
    return (docs.mapInArrow(count, PACKED).repartition(parts, "part")
            .mapInPandas(merge, "part int, kind int, keys binary, extra binary, contexts binary"))


def context_sums(table: DataFrame) -> np.ndarray:
    """Sum the contexts' rows; there is one for each word of the vocabulary, and symbol 0."""
    names = [f"s{i}" for i in range(RELIABLE + 3)]

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packed in frame.contexts:
                found = pd.DataFrame(np.frombuffer(packed).reshape(-1, RELIABLE + 4), columns=["context", *names])
                yield found.astype({"context": "int64"})
    schema = ", ".join(["context long", *[f"{n} double" for n in names]])
    return (table.select("contexts").mapInPandas(rows, schema)
            .groupBy("context").agg(*[F.sum(n) for n in names]).toPandas().to_numpy(np.float64))


def follower_counts(table: DataFrame, words: DataFrame) -> DataFrame:
    """Packed by part, as kind 2: how often the rare words after its rare words were seen in all."""
    def followers(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                partner = np.unique(unpack(row.extra).reshape(2, -1)[0])
                yield pd.DataFrame({"word": partner[is_rare(partner)]}).assign(part=row.part)

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("word")
        return pd.DataFrame({"part": frame.part[:1], "kind": 2, "docs": b"", "keys": pack(frame.word.to_numpy()),
                             "extra": pack(frame.n.to_numpy())})
    return (table.where("kind = 1").select("part", "extra").mapInPandas(followers, "word long, part int")
            .join(words, "word").groupBy("part").applyInPandas(packed, PACKED))


@dataclass
class Backoff:
    """Discounts of bigram counts and, by context symbol, backoff weights."""
    discount: np.ndarray
    alpha: np.ndarray
    scale: np.ndarray  # of seen pairs; 1 unless a context was followed by every word


def backoff_weights(d: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``alpha`` and ``scale`` of contexts seen ``counts`` times, from their rows of ``add_contexts``."""
    seen = (sums[:, :RELIABLE] * (np.arange(1, RELIABLE + 1) * d[1:])).sum(axis=1) + sums[:, RELIABLE + 1]
    seen /= np.maximum(counts, 1)
    left, unused = np.maximum(1 - seen, 0), 1 - sums[:, -1]
    # A context without reserved mass still leaves some to words not seen after it.
    full = (unused > 1e-9) & (left < 1e-9)
    scale = np.where(full, 1 - 1 / (counts + 1.0), 1.0)
    left = np.where(full, 1 - seen * scale, left)
    closed = unused <= 1e-9
    scale = np.where(closed, 1 / np.maximum(seen, 1e-300), scale)
    return np.where(closed, 1.0, left / np.maximum(unused, 1e-9)), scale


def fit_backoff(unigrams: Unigrams, sums: np.ndarray) -> Backoff:
    by_context = np.zeros((len(unigrams.counts), RELIABLE + 3))
    by_context[sums[:, 0].astype(np.int64)] = sums[:, 1:]
    d = discounts(np.concatenate([[0.0], by_context[:, :RELIABLE + 1].sum(axis=0)]))
    alpha, scale = backoff_weights(d, unigrams.counts, by_context)
    alpha[0] = 1.0  # Each rare word's own weight is in its part of the table.
    return Backoff(d, alpha, scale)


def log_probabilities(keys: np.ndarray, table: np.ndarray, counts: np.ndarray, unigrams: Unigrams,
                      backoff: Backoff) -> np.ndarray:
    """log10 p(word | context) of pairs of frequent words, given the part of the table that would hold them."""
    context, word = keys >> (VOCABULARY_BITS + 1), keys & (BEFORE - 1)
    found = backoff.alpha[context] * unigrams.probabilities[word]
    if len(table):
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        seen = np.flatnonzero(table[at] == keys)
        found[seen] = (backoff.scale[context[seen]] * discounted(counts[at[seen]], backoff.discount)
                       / unigrams.counts[context[seen]])
    return np.log10(found)


class RareWords:
    """The rare words of one part of the table, with their pairs."""

    def __init__(self, word: np.ndarray, others: np.ndarray, followers: np.ndarray, follower_counts: np.ndarray,
                 unigrams: Unigrams, backoff: Backoff) -> None:
        self.unigrams, self.backoff = unigrams, backoff
        partner, n = others
        after = ~is_before(partner)
        self.words, heads, of = np.unique(word[after], return_index=True, return_inverse=True)
        self.counts = np.add.reduceat(n[after], heads) if len(heads) else heads
        # The probability of the word after a rare one, and the part of it that is scored here:
        # that of a rare word is scored in its own part.
        p = unigrams.probabilities[np.where(is_rare(partner), 0, partner & (BEFORE - 1))]
        rare = np.flatnonzero(is_rare(partner))
        p[rare] = unigrams.of_counts(follower_counts[np.searchsorted(followers, partner[rare])])
        self.alpha, scale = backoff_weights(backoff.discount, self.counts,
                                            add_contexts(word[after], n[after], p[after])[:, 1:])
        score = discounted(n, backoff.discount)
        score[after] *= (scale / np.maximum(self.counts, 1))[of]
        context = partner[~after] - BEFORE
        score[~after] *= backoff.scale[context] / unigrams.counts[context]
        score[rare] /= p[rare]
        keys = self.keys(word, partner)
        order = np.argsort(keys)
        self.pairs, self.scores = keys[order], score[order]

    @staticmethod
    def keys(word: np.ndarray, partner: np.ndarray) -> np.ndarray:
        return mix(mix(word.view(np.uint64)) + partner.view(np.uint64))

    def look_up(self, word: np.ndarray, partner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the words were seen, and what each pair adds to the log10 score of its text."""
        n, alpha = np.zeros(len(word), np.int64), np.ones(len(word))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            hit = self.words[at] == word
            n[hit], alpha[hit] = self.counts[at[hit]], self.alpha[at[hit]]
        before, rare = is_before(partner), is_rare(partner)
        symbol = np.where(rare, 0, partner & (BEFORE - 1))
        found = np.where(before, self.backoff.alpha[symbol] * self.unigrams.of_counts(n),
                         alpha * np.where(rare, 1.0, self.unigrams.probabilities[symbol]))
        if len(self.pairs):
            keys = self.keys(word, partner)
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            found = np.where(self.pairs[at] == keys, self.scores[at], found)
        return n, np.log10(found)


def score_texts(docs: DataFrame, table: DataFrame, followers: DataFrame, unigrams: Unigrams, backoff: Backoff,
                parts: int) -> DataFrame:
    """Per text: tokens, known tokens, the additive unigram score and the model's score."""
    sent = docs.sparkSession.sparkContext.broadcast((vars(unigrams), vars(backoff)))
    columns = ["n_tokens", "n_known", "base_score", "score"]

    def compress(sums: np.ndarray) -> bytes:
        return pa.compress(np.ascontiguousarray(sums).tobytes(), "zstd", asbytes=True)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model, task = WordHasher(), Unigrams(**sent.value[0]), TaskContext.get().partitionId()
        logs = np.where(model.counts > 0, np.log10(model.counts + SMOOTHING), np.log10(SMOOTHING))
        logs[0] = 0.0  # Rare words are scored where their counts are.
        logs -= np.log10(model.total + SMOOTHING * (model.distinct + 1))
        known = model.counts > 0
        known[0] = False
        common, rare, ids, sums, size, group = [], [], [], [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            name = np.array([task, group, size]).tobytes()
            keys, text = np.concatenate(common, axis=1)
            order = np.argsort(keys, kind="stable")
            yield packed_rows(keys[order], text[order], parts, 3, name)
            word, *others = np.concatenate(rare, axis=1)
            order = np.argsort(word, kind="stable")
            yield packed_rows(word[order], np.stack(others)[:, order], parts, 4, name)
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task + group) % parts], pa.int32()), pa.array([5], pa.int32()), pa.array([name]),
                 pa.array([pack(np.concatenate(ids))]), pa.array([compress(np.concatenate(sums, axis=1))])],
                ["part", "kind", "docs", "keys", "extra"])
        for chunk in chunks(batches, 2 << 20):
            found, texts = find_pairs(chunk, hasher, model), len(chunk.ids)
            common.append(found.common + [[0], [size]])
            rare.append(found.rare + [[0], [0], [size]])
            ids.append(chunk.ids)
            sums.append(np.stack([np.bincount(found.text, minlength=texts),
                                  np.bincount(found.text, known[found.symbols], texts),
                                  np.bincount(found.text, logs[found.symbols], texts),
                                  np.zeros(texts)]))
            size += texts
            if sum(x.shape[1] for x in common + rare) > _FLUSH:
                yield from packed()
                common, rare, ids, sums, size, group = [], [], [], [], 0, group + 1
        if common:
            yield from packed()

    def answer(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, weights = Unigrams(**sent.value[0]), Backoff(**sent.value[1])
        none = np.zeros(0, np.int64)
        part, held, words = None, {}, None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.part != part:
                    part, held, words = row.part, {}, None
                if row.kind < 3:
                    held[row.kind] = unpack(row.keys), unpack(row.extra)
                    continue
                if row.kind == 5:
                    yield pd.DataFrame({"docs": [row.docs], "ids": [row.keys], "sums": [row.extra]})
                    continue
                texts = int(np.frombuffer(row.docs, np.int64)[2])
                sums = np.zeros((len(columns), texts))
                if row.kind == 3:
                    scores = log_probabilities(unpack(row.keys), *held.get(0, (none, none)), model, weights)
                    sums[3] = np.bincount(unpack(row.extra), scores, texts)
                else:
                    if words is None:
                        word, others = held.pop(1, (none, none))
                        words = RareWords(word, others.reshape(2, -1), *held.pop(2, (none, none)), model, weights)
                    partner, text = unpack(row.extra).reshape(2, -1)
                    n, scores = words.look_up(unpack(row.keys), partner)
                    sums[3] = np.bincount(text, scores, texts)
                    once = is_before(partner)  # Each rare word has one row with the word before it.
                    sums[1] = np.bincount(text[once], n[once] > 0, texts)
                    sums[2] = np.bincount(text[once], np.log10(n[once] + SMOOTHING), texts)
                yield pd.DataFrame({"docs": [row.docs], "ids": [b""], "sums": [compress(sums)]})

    def add_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, ids, total = None, np.zeros(0, np.int64), np.zeros((len(columns), 0))
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.docs != docs:
                    yield pd.DataFrame({"doc_id": ids, **dict(zip(columns, total))})
                    docs = row.docs
                    total = np.zeros((len(columns), int(np.frombuffer(docs, np.int64)[2])))
                if row.ids:
                    ids = unpack(row.ids)
                total += np.frombuffer(pa.decompress(row.sums, total.nbytes, "zstd", asbytes=True)).reshape(total.shape)
        yield pd.DataFrame({"doc_id": ids, **dict(zip(columns, total))})
    stored = table.selectExpr("part", "kind", "CAST(NULL AS binary) AS docs", "keys", "extra")
    return (docs.mapInArrow(ask, PACKED).unionByName(stored).unionByName(followers).repartition(parts, "part")
            .sortWithinPartitions("part", "kind").mapInPandas(answer, "docs binary, ids binary, sums binary")
            .repartition(parts, "docs").sortWithinPartitions("docs")
            .mapInPandas(add_up, ", ".join(["doc_id long", *[f"{c} double" for c in columns]])))


def score_documents(spark: SparkSession, docs: DataFrame, vocabulary: int = 1 << VOCABULARY_BITS) -> DataFrame:
    """Train on the texts that are not held out and score all of them.

    ``docs`` has doc_id (unique, not null), text (null: empty) and held_out.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (an
    additively smoothed unigram model) and score, both log10 probabilities.
    ``vocabulary`` bounds what each task holds, not what the model learns.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    parts = part_count(docs)
    folder = new_run_dir(spark, "katz")
    count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    unigrams = fit_unigrams(words, vocabulary)
    count_bigrams(docs, unigrams, parts).write.parquet(f"{folder}/bigrams")
    table = spark.read.parquet(f"{folder}/bigrams")
    backoff = fit_backoff(unigrams, context_sums(table))
    score_texts(docs, table, follower_counts(table, words), unigrams, backoff, parts).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    return (docs.select("doc_id", "held_out").join(scores.drop("score"), "doc_id")
            .join(scores.select("doc_id", "score"), "doc_id")
            .select("doc_id", "held_out", *[F.col(c).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                    F.lit(unigrams.total).cast("long").alias("train_tokens"), "base_score", "score"))
