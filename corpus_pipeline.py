"""Clean a folder of documents and pack what stays into training sequences.

Every stage takes what its predecessor kept; all but the last return documents
with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import importance, packing, positional_index, secrets, simhash
from strata.session import new_run_dir


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble those labelled good and not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AND toxic = 0 AS is_target")
    drawn = importance.resample(spark, docs, labels)
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(spark, docs, shingle=3, budget=3)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    bad = positional_index.contamination(spark, docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random strings in the texts with a mark."""
    model = secrets.fit(secrets.labelled_samples(docs))
    # Longer than any column of the documents, so these names clash with none.
    known, spans = (f"{max(docs.columns, key=len)}_{name}" for name in ("known", "secrets"))
    found = secrets.find_secrets(docs, model, known, spans)
    return found.withColumn("text", secrets.redact(F.col("text"), F.col(spans))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens their place in sequences of 2,048."""
    return packing.pack_documents(spark, docs, capacity=2048)


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
