"""Align the tokens of two tokenizers and score each aligned pair by its use in the corpus.

Tokens of a byte-level BPE (A) and of a sentencepiece model (B) are linked where
their bytes overlap.  An inverted index has compressed bitmaps for each pair of
ids: one marks the documents in which the pair is linked, further planes hold the
binary digits of how many more links a document has.  Bitmaps of successive texts
are OR-merged; counting their bits gives a pair's documents and links.  Its
postings then carry these totals back to the documents.

Neither tokenizer merges across a space or line end that follows something else,
so texts are aligned stretch by stretch, and a Python worker remembers stretches.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import STRETCH, Encoder, load_tables, remember
from strata.llm.text import chunks, ranges
from strata.session import new_run_dir

#: A posting is one number: id of A, id of B (20 bits each), plane (5), document in its block (16).
B_AT, PLANE_AT, ID, DOCS = 21, 16, (1 << 20) - 1, 1 << 16
#: Postings that a task merges before it writes their bitmaps.
HELD = 3_000_000
ROW = pa.schema([("block", pa.int64()), ("number", pa.int32()), ("doc_id", pa.int64()),
                 *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                 ("groups_sha256", pa.string()), ("groups", pa.string()),
                 ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("packed", pa.bool_()), ("bits", pa.binary())])
ROW_DDL = ("block long, number int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "groups string, a int, b int, plane int, packed boolean, bits binary")


class Aligner:
    """Aligns stretches of text: (A tokens, B tokens, groups as text, links as ``a << 20 | b``)."""

    def __init__(self, tables: dict):
        self.encode = Encoder(tables["a"], use_special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=tables["b"])
        self.a_sizes, self.known = [len(n) for n in tables["a"]["names"]], tables["known"]
        self.b_names = [self._bytes(i) for i in range(self.pieces.get_piece_size())]
        self.space = self.pieces.piece_to_id("▁")

    def _bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def __call__(self, stretches: list[str]) -> list[tuple[int, int, int, str, bytes] | None]:
        """None stands for a stretch that B does not reproduce."""
        new = [s for s in stretches if s not in self.known]
        fresh = {}
        # The model puts a space before what it encodes.
        for stretch, pieces in zip(new, self.pieces.encode([s.removeprefix(" ") for s in new], num_threads=1)):
            if stretch[0] != " ":
                pieces = pieces[1:]
            elif stretch == " ":
                pieces = [self.space]
            fresh[stretch] = found = self._align(stretch, pieces)
            remember(self.known, stretch, found)
        return [fresh[s] if s in fresh else self.known[s] for s in stretches]

    def _align(self, stretch: str, b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        if b"".join([self.b_names[i] for i in b]) != stretch.encode():
            return None
        a = np.frombuffer(self.encode.stretch(stretch), np.int32).tolist()
        links, groups = [], []
        i = j = from_i = from_j = 0
        end_a, end_b = self.a_sizes[a[0]], len(self.b_names[b[0]])
        while True:
            links.append(a[i] << 20 | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                if i == len(a):
                    return len(a), len(b), len(groups), ";".join(groups), np.array(links).tobytes()
                from_i, from_j = i, j
            if step_a:
                end_a += self.a_sizes[a[i]]
            if step_b:
                end_b += len(self.b_names[b[j]])


def document_planes(links: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Postings of linked pairs: plane 0 for their documents, the others for further links."""
    keys, times = np.unique((links >> 20) << (B_AT + 20) | (links & ID) << B_AT | docs, return_counts=True)
    planes, more = [keys], times - 1
    for plane in range(1, int(more.max(initial=0)).bit_length() + 1):
        planes.append(keys[more >> (plane - 1) & 1 > 0] | plane << PLANE_AT)
    return np.concatenate(planes)


def bitmaps(postings: np.ndarray, block: int, texts: int) -> Iterator[pa.RecordBatch]:
    """OR-merge postings into a bitmap for each pair and plane.

    Bitmaps with few bits are lists of 16-bit document numbers, the others are packed.
    """
    postings = np.sort(postings)
    heads = np.flatnonzero(np.diff(postings >> PLANE_AT, prepend=-1))
    sizes, docs, width = np.diff(heads, append=len(postings)), (postings & (DOCS - 1)).astype(np.uint16), (texts + 7) // 8
    for packed in (False, True):
        rows = np.flatnonzero((2 * sizes > width) == packed)
        bits = docs[ranges(heads[rows], sizes[rows])]
        if packed:
            data, bounds = np.zeros(len(rows) * width, np.uint8), np.arange(len(rows) + 1) * width
            np.add.at(data, np.repeat(bounds[:-1], sizes[rows]) + (bits >> 3), np.uint8(128) >> (bits & 7).astype(np.uint8))
        else:
            data, bounds = bits, np.concatenate([[0], np.cumsum(2 * sizes[rows])])
        keys = postings[heads[rows]]
        binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        yield filled(len(rows), block=pa.array(np.full(len(rows), block)), bits=binary, packed=pa.array([packed] * len(rows)),
                     a=pa.array((keys >> (B_AT + 20)).astype(np.int32)), b=pa.array((keys >> B_AT & ID).astype(np.int32)),
                     plane=pa.array((keys >> PLANE_AT & 31).astype(np.int32)))


def filled(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in ROW], schema=ROW)


def _index(tables: Broadcast, keep_groups: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    align, block, texts, held = Aligner(tables.value), TaskContext.get().partitionId() << 32, 0, []
    small = (batch.slice(at, DOCS) for batch in batches for at in range(0, len(batch), DOCS))
    for chunk in chunks(small, 2 << 20):
        size = len(chunk.ids)
        if texts + size > DOCS or sum(map(len, held)) > HELD:
            yield from bitmaps(np.concatenate(held), block, texts)
            block, texts, held = block + 1, 0, []
        number: defaultdict[str, int] = defaultdict(count().__next__)
        used = [np.fromiter(map(number.__getitem__, STRETCH.findall(f" {text}") if text else ()), np.int32)
                for text in chunk.rows.column(1).to_pylist()]
        aligned = align(list(number))
        odd = np.array([found is None for found in aligned], bool)
        used = [stretches[:0] if odd[stretches].any() else stretches for stretches in used]
        aligned = [found or (0, 0, 0, "", b"") for found in aligned]
        flat = np.concatenate(used)
        bounds = np.concatenate([[0], np.cumsum([*map(len, used)])])
        sizes = np.array([(a, b, groups, len(links) // 8) for a, b, groups, _, links in aligned], np.int64).reshape(-1, 4)
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes[flat], axis=0)])
        totals = (sums[bounds[1:]] - sums[bounds[:-1]]).T
        texts_of = [found[3] for found in aligned]
        groups = [";".join([texts_of[i] for i in stretches.tolist()]) for stretches in used]
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        yield filled(size, block=pa.array(np.full(size, block)), number=pa.array(np.arange(texts, texts + size, dtype=np.int32)),
                     doc_id=chunk.rows.column(0), groups_sha256=pa.array(digests),
                     groups=pa.array(groups if keep_groups else [None] * size, pa.string()),
                     **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, totals))))
        links = np.frombuffer(b"".join([found[4] for found in aligned]), np.int64)
        first = np.cumsum(sizes[:, 3]) - sizes[:, 3]
        docs = np.repeat(np.arange(texts, texts + size), totals[3])
        held.append(document_planes(links[ranges(first[flat], sizes[flat, 3])], docs))
        texts += size
    if held:
        yield from bitmaps(np.concatenate(held), block, texts)


def pair_totals(postings: DataFrame) -> DataFrame:
    """(a, b, documents, links, is_best) of each pair; the best pairs of a B id have the most links."""
    marked = F.when(F.col("packed"), F.bitmap_count("bits")).otherwise(F.octet_length("bits") / 2).cast("long")
    pairs = postings.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, marked)).alias("documents"),
                                           F.sum(marked * F.expr(WEIGHT)).alias("links"))
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("is_best"))


#: Links that a bit of a plane stands for.
WEIGHT = "IF(plane < 2, 1L, shiftleft(1L, plane - 1))"


def _document_scores(rows: pa.Table) -> pa.Table:
    """Add up what the bitmaps of one block return to its documents."""
    totals = np.zeros((2, DOCS), np.int64)
    for packed in (False, True):
        chosen = rows.filter(pc.equal(rows["packed"], packed))
        bits, weight = chosen["bits"].to_pylist(), chosen["weight"].to_numpy()
        if packed:
            found = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b in bits]
            docs, sizes = np.concatenate([np.zeros(0, np.int64), *found]), np.array([*map(len, found)], np.int64)
        else:
            docs, sizes = np.frombuffer(b"".join(bits), np.uint16), np.array([len(b) // 2 for b in bits], np.int64)
        np.add.at(totals[0], docs, np.repeat(weight * chosen["links"].to_numpy(), sizes))
        np.add.at(totals[1], docs, np.repeat(weight * chosen["is_best"].to_numpy(), sizes))
    number = np.flatnonzero(totals[0])
    return pa.table({"block": np.full(len(number), rows["block"][0].as_py()), "number": number.astype(np.int32),
                     "count_sum": totals[0, number], "n_best": totals[1, number]})


def align_documents(spark: SparkSession, docs: DataFrame, bpe_file: str, piece_file: str,
                    keep_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align each text's tokens and score its links; returns (documents, pairs).

    Both tokenizers read a space and then the text, with special tokens as plain
    text.  ``docs`` has doc_id (long) and text; other columns are ignored and repeated
    ids are separate documents.  A text that is null, empty or not reproduced by the
    sentencepiece model has no tokens: zeros and empty groups.

    Documents have n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair has
    the most links of its B id), count_sum (corpus-wide links of the pair, summed over
    links), groups_sha256 and, if kept, ``groups``: ids up to each common end of
    tokens, as ``a1,a2|b1;a3|b2,b3``.  Pairs are as in ``pair_totals``.  Both model
    files are read on Spark's driver.
    """
    with open(piece_file, "rb") as file:
        tables = spark.sparkContext.broadcast({"a": load_tables(bpe_file), "b": file.read(), "known": {}})
    folder = new_run_dir(spark, "alignment")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_index, tables, keep_groups), ROW_DDL)
     .write.option("compression", "zstd").parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    postings = index.where("bits IS NOT NULL").select("block", "a", "b", "plane", "packed", "bits")
    pair_totals(postings).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    returned = (postings.join(pairs, ["a", "b"])
                .select("block", "packed", "bits", F.expr(WEIGHT).alias("weight"), "links", F.col("is_best").cast("long"))
                .groupBy("block").applyInArrow(_document_scores, "block long, number int, count_sum long, n_best long"))
    found = index.where("bits IS NULL").join(returned, ["block", "number"], "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
                        *["groups"] * keep_groups), pairs
