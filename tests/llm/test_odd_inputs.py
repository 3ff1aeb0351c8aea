"""Inputs that once gave wrong results or took very long. All texts are made up here."""

import os
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import nearest, packing, positional_index, secrets, warc_derivatives


def test_no_phrase_begins_before_the_first_word(spark):
    benchmark = spark.createDataFrame([("a", "x x y")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x y z x w"), (2, "x"), (3, "y"), (4, "w x x y")], "doc_id long, text string")
    got = {r.doc_id: r.n_hit for r in positional_index.contamination(spark, docs.coalesce(1), benchmark).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 3}
    for text, hits in (("x y z x w", 0), ("y x x", 0), ("x x y", 3)):
        alone = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert positional_index.contamination(spark, alone, benchmark).first().n_hit == hits


def test_packing_knows_the_end_token(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in packing.pack_documents(spark, docs, keep_ids=True).collect():
        assert row.ids == [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]


def test_every_query_gets_k_neighbours_among_equal_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([np.tile(rng.normal(size=8), (950, 1)), rng.normal(size=(50, 8))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest.nearest(spark, table, table.where("vec_id % 20 = 0"), k=20)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}


def test_long_runs_are_scored_in_one_pass(spark):
    model = secrets.RandomnessModel([float(i % 7) for i in range(secrets._WIDTH ** 2)])
    codes = [secrets.ALPHABET.find(c) + 1 for c in "aB3+"]
    assert spark.range(1).select(model.score(F.lit("aB3+"))).first()[0] == sum(
        model.ratios[a * secrets._WIDTH + b] for a, b in zip(codes, codes[1:]))
    docs = spark.createDataFrame([(1, "aB3" * 300_000)], "doc_id long, text string")
    began = time.monotonic()
    assert len(secrets.find_secrets(docs, model).first().secrets) == 1
    assert time.monotonic() - began < 60


def test_unclosed_tags_take_linear_time():
    began = time.monotonic()
    for tag in ("<!--", "<script>", "<script", "<p", "<style><!--"):
        warc_derivatives.plain_text(tag * 200_000)
    assert time.monotonic() - began < 30
    page = "<!doctype html><p>a<!-- b --><SCRIPT x>c</script >d</p><style>e<p>f < g"
    assert warc_derivatives.plain_text(page) == "a d\ne\nf < g"
