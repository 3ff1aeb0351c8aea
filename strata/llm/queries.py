"""Jobs over a folder of tables: documents, benchmark, embeddings, conversations, labels.

Each takes a session and the folder, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (bpe, importance, katz, nearest, packing, pair_bitmaps, phrases, positional_index, repeats,
                        secrets, simhash)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside 13-word benchmark windows, and the verdict."""
    found = positional_index.contamination(
        spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the smallest document that near-duplicate links lead to."""
    found = simhash.near_duplicates(spark, table(spark, folder, "documents"), shingle=3, budget=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def pack_token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2,048 tokens."""
    return packing.pack_documents(spark, table(spark, folder, "documents"), capacity=2048)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of known form by kind, and all spans with random strings."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit(secrets.labelled_samples(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(secrets.KNOWN)]
    return found.select("doc_id", *counts, F.sha2(secrets.describe(F.col("known")), 256).alias("base_sha256"),
                        secrets.describe(F.col("secrets")).alias("spans"))


def select_quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn as resembling those labelled good and not toxic."""
    labels = table(spark, folder, "labels").selectExpr("doc_id", "quality = 1 AND toxic = 0 AS is_target")
    return importance.resample(spark, table(spark, folder, "documents"), labels)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector whose id divides by 20, the 20 others with the largest inner product."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"), k=20)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, a tenth of them held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return katz.score_documents(spark, table(spark, folder, "documents").withColumn("held_out", held_out))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings that earlier documents have."""
    found = repeats.remove_repeats(spark, table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: digests of its byte-level BPE ids and of the text that they decode to."""
    file = tokenizer("byte_bpe_50k.json")
    found = bpe.decode(bpe.encode(table(spark, folder, "documents"), file), file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how byte-level BPE tokens and sentencepiece tokens match, and how usual their pairs are."""
    found, _ = pair_bitmaps.align_documents(spark, table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                                            tokenizer("piece_bpe_32k.model"))
    return found


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most binding phrases of two or three words in each language."""
    return phrases.mine_phrases(spark, table(spark, folder, "documents"))
