"""Nearest neighbours by inner product with an adaptive scan of the dimensions.

Vectors are dealt into lists around centroids.  Within a probed list, candidates
are scored in blocks of columns of randomly rotated vectors.  After each block a
partial inner product estimates the whole one; a candidate is abandoned as soon
as a test says that it can hardly reach the results found so far.  What remains
is scored exactly on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

#: Vectors that centroids are fitted on at most, chosen by a hash of their id.
SAMPLE = 20_000
#: Rows of a list that one task scans; longer lists are split.
LIST_PART = 20_000
COLUMN_BLOCK = 16
#: Standard deviations by which an estimate must fall short to be abandoned.
CONFIDENCE = 3.0
RESULT = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, empty and zero vectors and non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
        & F.exists("embedding", lambda x: x != 0))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = unit[np.random.default_rng(3).permutation(len(unit))[:lists]]
    for _ in range(rounds):
        near = np.argmax(unit @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-30), centroids)
    return centroids


def needed_probes(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float) -> int:
    """Lists to probe so that ``recall`` of the true neighbours in the sample lie in them."""
    asks = sample[:256]
    scores = asks @ sample.T
    scores[np.arange(len(asks)), np.arange(len(asks))] = -np.inf
    k = min(k, len(sample))
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    own = np.argmax(sample @ centroids.T, axis=1)
    place = np.argsort(np.argsort(-(asks @ centroids.T), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(place, own[best], axis=1), recall, method="higher")) + 1


def scan(ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, rest: np.ndarray, own: int,
         query: np.ndarray, turned: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a list for one query.

    ``rest[b]`` has the norms of the rotated vectors beyond column block b, and
    ``first`` the products over the first block.
    """
    alive = np.flatnonzero(ids != own)
    partial = first[alive]
    width = rotated.shape[1]
    for b, start in enumerate(range(0, width, COLUMN_BLOCK)):
        if len(alive) <= 2 * k:
            break
        stop = min(start + COLUMN_BLOCK, width)
        if b:
            partial += rotated[alive, start:stop] @ turned[start:stop]
        if stop == width:
            break
        # The remaining columns of two rotated vectors are as good as random
        # directions, so their product has this standard deviation.
        spread = CONFIDENCE * rest[b][alive] * np.linalg.norm(turned[stop:]) / math.sqrt(width - stop)
        floor = np.partition(partial - spread, len(alive) - k)[len(alive) - k]
        keep = partial + spread >= floor
        alive, partial = alive[keep], partial[keep]
    scores = (vectors[alive] * query).sum(axis=1)
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20,
            lists: int | None = None, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but for itself.

    Both tables have vec_id (unique) and embedding (arrays of one length); unusable
    vectors take no part.  By default there are about sqrt(n) / 4 lists, at most
    4,096; as many are probed as hold the share ``recall`` of the neighbours within
    the sample.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    vectors, queries = usable(vectors), usable(queries)
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    if chosen.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Equal vectors would give equal centroids, all but one with an empty list.
    sample = np.unique(np.stack(chosen.embedding).astype(np.float64), axis=0)
    lists = lists or min(4096, len(sample), max(1, round(math.sqrt(vectors.count()) / 4)))
    centroids = fit_centroids(sample, lists)
    probes = needed_probes(sample, centroids, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(sample.shape[1],) * 2))[0]
    sent = spark.sparkContext.broadcast((centroids, rotation))

    def assign(count: int):
        @F.pandas_udf("array<int>")
        def lists_of(embeddings: pd.Series) -> pd.Series:
            near = -(np.stack(embeddings).astype(np.float64) @ sent.value[0].T)
            first = np.argpartition(near, count - 1, axis=1)[:, :count] if count < near.shape[1] else \
                np.tile(np.arange(near.shape[1]), (len(near), 1))
            return pd.Series(list(first.astype(np.int32)))
        return lists_of

    folder = new_run_dir(spark, "nearest")
    vectors.withColumn("list", assign(1)("embedding")[0]).write.parquet(f"{folder}/lists")
    stored = spark.read.parquet(f"{folder}/lists")
    parts = F.broadcast(stored.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).alias("parts")))
    dealt = stored.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"})
        ids, own = left.vec_id.to_numpy(), np.stack(left.embedding).astype(np.float64)
        rotated = own @ sent.value[1]
        squares = np.cumsum((rotated ** 2)[:, ::-1], axis=1)[:, ::-1]
        rest = [np.sqrt(squares[:, c]) for c in range(COLUMN_BLOCK, rotated.shape[1], COLUMN_BLOCK)]
        asks = np.stack(right.embedding).astype(np.float64)
        found = []
        for some in range(0, len(asks), 1024):
            part = asks[some:some + 1024]
            turned = part @ sent.value[1]
            first = turned[:, :COLUMN_BLOCK] @ rotated[:, :COLUMN_BLOCK].T
            found += [(q, *scan(ids, own, rotated, rest, q, x, t, f, k))
                      for q, x, t, f in zip(right.vec_id[some:some + 1024], part, turned, first)]
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found])})

    def search_lists(asks: DataFrame) -> DataFrame:
        asked = asks.join(parts, "list").withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        return (dealt.select("list", "part", "vec_id", "embedding").groupBy("list", "part")
                .cogroup(asked.select("list", "part", "vec_id", "embedding").groupBy("list", "part"))
                .applyInPandas(search, RESULT))
    search_lists(queries.withColumn("list", F.explode(assign(probes)("embedding")))).write.parquet(f"{folder}/found")
    results = spark.read.parquet(f"{folder}/found")
    enough = results.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    if not short.isEmpty():
        # Their lists hold too few vectors, so they search all lists.
        everywhere = short.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(centroids) - 1))))
        results = (results.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
                   .unionByName(search_lists(everywhere)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
