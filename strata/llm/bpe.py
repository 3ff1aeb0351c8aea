"""Byte-level BPE: encode texts to token ids and decode ids to texts.

A word's bytes form a doubly linked list of symbols.  A priority queue holds the
merges that neighbours allow, lowest rank first and then leftmost; an entry whose
symbols have since changed is stale and skipped.  So a word of n bytes takes
O(n log n) steps, however long it is.  Ids decode by joining the bytes that the
vocabulary has for them.

Most words occur again and again, so each Python worker keeps the ids of those it
has seen, up to a fixed number, across tasks.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from strata.llm.text import chunks, ranges

#: Text up to where a space or line end follows something else.  Byte-level
#: tokenizers never merge across these places.
STRETCH = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*$)?|\s+")
#: How byte-level tokenizers split ASCII text into words.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                         r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Stretches and words that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 1_000_000, 100
#: Stands for no symbol in a list of symbols; no vocabulary has this id.
_NONE = (1 << 20) - 1


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def load_tables(file: str) -> dict:
    """Vocabulary, merges and special tokens of a tokenizer file, as plain data for a broadcast."""
    with open(file, encoding="utf-8") as opened:
        stored = json.load(opened)
    model, added = stored["model"], stored["added_tokens"]
    if stored["pre_tokenizer"]["type"] != "ByteLevel" or stored["normalizer"] or stored["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("only byte-level tokenizers without normalisation can be read")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("special tokens must match as plain strings")
    vocabulary = model["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    pairs = [(a, b) for a, b in pairs]
    byte_of = byte_characters()
    names = {i: bytes(map(byte_of.get, token)) for token, i in vocabulary.items() if byte_of.keys() >= set(token)}
    names |= {t["id"]: t["content"].encode() for t in added}
    return {"symbols": [vocabulary[c] for c in sorted(byte_of, key=byte_of.get)],
            "ranks": {vocabulary[a] << 20 | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)},
            "merged": [vocabulary[a + b] for a, b in pairs],
            "special": {t["content"]: t["id"] for t in added},
            "names": [names.get(i, b"") for i in range(max(names) + 1)], "words": {}, "stretches": {}}


def merge_symbols(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Apply merges to the symbols of one word, lowest rank first.

    ``ranks`` has the rank of the merge of two neighbours ``left << 20 | right``.
    """
    end = len(symbols)
    symbols.append(_NONE)
    after, before = list(range(1, end + 2)), list(range(-1, end))
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    queue = [rank << 40 | at for at, (left, right) in enumerate(zip(symbols, symbols[1:]))
             if (rank := rank_of(left << 20 | right)) is not None]
    heapq.heapify(queue)
    while queue:
        entry = pop(queue)
        at, rank = entry & 0xFFFFFFFFFF, entry >> 40
        other = after[at]
        if rank_of(symbols[at] << 20 | symbols[other]) != rank:
            continue  # stale
        symbols[at] = new = merged[rank]
        symbols[other] = _NONE
        after[at] = following = after[other]
        before[following] = at
        if (rank := rank_of(new << 20 | symbols[following])) is not None:
            push(queue, rank << 40 | at)
        if at and (rank := rank_of(symbols[before[at]] << 20 | new)) is not None:
            push(queue, rank << 40 | before[at])
    return [s for s in symbols if s != _NONE]


class Encoder:
    """Encodes texts with the tables of ``load_tables``."""

    def __init__(self, tables: dict, use_special: bool = True):
        self.tables = tables
        self.split_words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        special = sorted(tables["special"], key=len, reverse=True) if use_special else []
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.split_words(text)]

    def stretch(self, text: str) -> bytes:
        """The ids of one stretch, as the bytes of 32-bit integers."""
        tables, found = self.tables, []
        for word in self._words(text):
            ids = tables["words"].get(word)
            if ids is None:
                symbols = [*map(tables["symbols"].__getitem__, word.encode())]
                ids = array("i", merge_symbols(symbols, tables["ranks"], tables["merged"])).tobytes()
                remember(tables["words"], word, ids)
            found.append(ids)
        return b"".join(found)

    def plain(self, text: str) -> bytes:
        """The ids of a text in which special tokens are ordinary characters."""
        known, found = self.tables["stretches"], []
        for stretch in STRETCH.findall(text):
            ids = known.get(stretch)
            if ids is None:
                ids = self.stretch(stretch)
                remember(known, stretch, ids)
            found.append(ids)
        return b"".join(found)

    def __call__(self, text: str) -> bytes:
        if not self.special:
            return self.plain(text)
        parts = self.special.split(text)
        return b"".join(array("i", [self.tables["special"][part]]).tobytes() if n % 2 else self.plain(part)
                        for n, part in enumerate(parts))


def remember(known: dict, key: str, value: object) -> None:
    if len(key) <= LONGEST:
        if len(known) >= REMEMBERED:
            known.clear()
        known[key] = value


def _encode(tables: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tables.value)
    for chunk in chunks(batches, 8 << 20):
        ids = [encoder(text or "") for text in chunk.rows.column(1).to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.ListArray.from_arrays(pa.array(bounds), flat)],
                                         ["doc_id", "ids"])


def _decode(names: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(n) for n in names.value] + [0])
    starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(names.value), np.uint8)
    for batch in batches:
        row = 0
        while row < len(batch):  # a few megabytes of text at a time
            bounds = batch.column(1).offsets.to_numpy()
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + (2 << 20), "right")) - 1)
            ids = pc.fill_null(batch.column(1).slice(row, end - row).flatten(), -1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(sizes) - 1), ids, len(sizes) - 1)
            joined = data[ranges(starts[ids], sizes[ids])].tobytes()
            lengths = np.concatenate([[0], np.cumsum(sizes[ids])])
            at = lengths[bounds[row:end + 1] - bounds[row]]
            texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])
            row = end


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of whole texts: (doc_id, text) to (doc_id, ids).

    Ids equal those of the tokenizers library for the same file, special tokens
    in the text included, none added.  Null and empty texts have no ids.  Repeated
    doc_ids are separate texts, other columns are ignored.  ``tokenizer_file``, a
    JSON file, is read on Spark's driver.
    """
    tables = docs.sparkSession.sparkContext.broadcast(load_tables(tokenizer_file))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, tables), f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts of token ids: (doc_id, ids) to (doc_id, ids, text).

    Special tokens appear as their strings.  Ids that the vocabulary lacks add
    nothing, bytes that are not UTF-8 become replacement characters, and a null or
    empty list gives an empty text.
    """
    names = tokens.sparkSession.sparkContext.broadcast(load_tables(tokenizer_file)["names"])
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.selectExpr("doc_id", "CAST(ids AS array<int>) AS ids").mapInArrow(
        partial(_decode, names), f"doc_id {kind}, ids array<int>, text string")
