"""The pipeline's stages and registered jobs on small texts made up here."""

import random

import pytest

import corpus_pipeline

WORDS = "the river runs past old stone houses where people sell bread and apples every morning".split()


def text(n):
    return " ".join(random.Random(n).choices(WORDS, k=80))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    # Column names that operators use themselves must pass through.
    rows = [(n, text(n), "en", "known", "spans") for n in range(60)]
    rows += [(100, text(3), "en", None, None), (101, None, None, None, None), (102, "", "en", "x", None),
             (103, "password = hunter2hunter2 " + text(70), "en", "x", None), (104, text(200), "en", "x", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, known string, secrets string") \
        .write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([("q1", text(200)), ("q2", None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(n, int(n % 3 > 0), 0) for n in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{out}/labels.parquet")
    return out


def test_each_stage_keeps_the_columns_and_makes_its_decision(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = {r.doc_id: r for r in stage(spark, docs, folder).select(docs.columns).collect()}
        gone, changed = before.keys() - after.keys(), {d for d, r in after.items() if r != before[d]}
        if name == "near-duplicates":
            assert 100 in gone and 3 not in gone and not changed
        elif name == "benchmark decontamination":
            assert gone == {104} and not changed
        elif name == "secret scan":
            assert not gone and 103 in changed and "hunter2" not in after[103].text
            assert all(r.known == before[d].known and r.secrets == before[d].secrets for d, r in after.items())


def test_stages_take_an_empty_table(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_the_chain_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and not {r.doc_id for r in packed} & {100, 104}
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
