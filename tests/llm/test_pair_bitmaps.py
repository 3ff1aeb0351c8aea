"""Token alignment against both libraries and plain counting, on texts made up here."""

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import pair_bitmaps
from strata.llm.bpe import load_tables

PARTS = ["a", "b", "the", " ", " ", "  ", "\n", "\t", "\r", ";", "'s", "1", "23", "é", "ß", "\x1c", "　", "\xa0", "!",
         "..", "<|endoftext|>", "<s>", "漢", "😀", "ing", " of", "\x00"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return dict(enumerate([None, "", " ", "▁ no", "same text", "same text", "xyz" * 3000, "the " * 500, *made]))


def expected(texts, files):
    """Everything from the libraries' tokens of the whole texts."""
    library, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    rows, links = {}, {}
    for doc, text in texts.items():
        a = library.encode(f" {text or ''}", add_special_tokens=False)
        b = pieces.encode(text or "")
        sizes = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        same = text and "▁" not in text
        # A token's characters stand for one byte each.
        ends_a = [sum(map(len, a.tokens[:n + 1])) for n in range(len(a.ids))]
        ends_b = [sum(sizes[:n + 1]) for n in range(len(b))]
        links[doc], groups, i, j = [], [[[], []]], 0, 0
        while same and i < len(a.ids):
            links[doc].append((a.ids[i], b[j]))
            both = ends_a[i] == ends_b[j]
            step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
            if step_a:
                groups[-1][0].append(a.ids[i])
            if step_b:
                groups[-1][1].append(b[j])
            i, j = i + step_a, j + step_b
            if both:
                groups.append([[], []])
        told = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])
        rows[doc] = [len(a.ids), len(b), len(groups) - 1, len(links[doc])] if same else [0, 0, 0, 0]
        rows[doc] += [hashlib.sha256(told.encode()).hexdigest() if same else "", told]
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for doc, found in links.items():
        rows[doc] += [sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found)]
    return rows, counts, Counter(pair for found in links.values() for pair in set(found))


@pytest.mark.parametrize("held", [pair_bitmaps.HELD, 50])
def test_alignment_equals_plain_counting(spark, texts, files, held, monkeypatch):
    monkeypatch.setattr(pair_bitmaps, "HELD", held)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bits string")
    found, pairs = pair_bitmaps.align_documents(spark, docs.repartition(3), *files, keep_groups=True)
    rows, counts, documents = expected(texts, files)
    got = {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.groups, r.n_best, r.count_sum]
           for r in found.collect()}
    assert got == rows
    assert {(r.a, r.b): (r.links, r.documents) for r in pairs.collect()} == {p: (n, documents[p]) for p, n in counts.items()}


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pair_bitmaps.align_documents(spark, docs, *files)[0].count() == 0

def test_texts_are_aligned_a_few_megabytes_at_a_time(files, monkeypatch):
    sizes, whole = [], pair_bitmaps.document_planes
    monkeypatch.setattr(pair_bitmaps, "document_planes",
                        lambda links, docs: sizes.append(len(links)) or whole(links, docs))
    monkeypatch.setattr(pair_bitmaps.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    with open(files[1], "rb") as file:
        tables = {"a": load_tables(files[0]), "b": file.read(), "known": {}}
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": ["the cat" + " the cat" * 12_500] * 60})
    rows = [r for b in pair_bitmaps._index(SimpleNamespace(value=tables), False, [batch]) for r in b["doc_id"].to_pylist()]
    assert [r for r in rows if r is not None] == list(range(60))
    assert max(sizes) < sum(sizes) / 2
