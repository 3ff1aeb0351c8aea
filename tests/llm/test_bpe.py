"""Byte-level BPE against the tokenizers library, on texts made up here."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, queries

PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "\r", "'s", "'", "1", "23", "é", "ß", "\x1c", "\x85", "　", "\xa0",
         "!", "..", "<|endoftext|>", "漢", "😀", "ing", "\x00", "՘"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 20))) for _ in range(3000)]
    return [None, "", "same", "same", "a" * 50_000, "<|endoftext|>", *made]


def test_ids_and_texts_equal_the_library(spark, file, texts):
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, file), file).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].text) == (ids, library.decode(ids, skip_special_tokens=False))


def test_decoding_odd_ids(spark, file):
    library = Tokenizer.from_file(file)
    half = library.encode("é", add_special_tokens=False).ids + library.encode("漢", add_special_tokens=False).ids[:1]
    tokens = spark.createDataFrame([(1, None), (2, []), (3, half), (4, [None, 64, 10**6, -5]), (5, [50256])],
                                   "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in bpe.decode(tokens, file).collect()}
    assert got == {1: "", 2: "", 3: library.decode(half), 4: "a", 5: "<|endoftext|>"}


def test_registered_job_gives_digests(spark, file, texts, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:50])], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(file)
    for row in queries.tokenize_documents(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), texts[row.doc_id] or "")]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_no_rows(spark, file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, file), file).count() == 0
