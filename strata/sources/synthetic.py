"""Synthetic customers and orders, generated on the executors.

Rows come from ``spark.range`` and every value is a hash of (seed, field,
row number), so the same seed and size give the same rows whatever the
partitioning, and nothing is built on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Given names and family names the generator draws from.
FIRST_NAMES = ["Ada", "Bruno", "Carmen", "Dmitri", "Elena", "Farid", "Greta", "Hiro",
               "Ines", "Jonas", "Kira", "Luis", "Maya", "Nils", "Olga", "Pavel",
               "Quinn", "Rosa", "Sven", "Tara", "Umar", "Vera", "Wim", "Yara"]
LAST_NAMES = ["Abbott", "Baker", "Castro", "Dalton", "Eriksen", "Fischer", "Garcia", "Horvat",
              "Ito", "Jansen", "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov",
              "Quiroga", "Rossi", "Silva", "Tanaka", "Ulrich", "Varga", "Weber", "Zhou"]
# The items an order can be for.
ITEMS = ["chair", "car", "toy"]


def _pick(values: list[str], seed: int, field: str, row: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.size(arr)) + 1).cast("int"))


def _uuid_like(seed: int, field: str, row: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def customers(spark: SparkSession, n: int, states: DataFrame, seed: int,
              run_time: datetime) -> DataFrame:
    """``n`` customers with ids 0..n-1, names, a state_id from ``states`` and times ``run_time``."""
    numbered = states.select("state_id", F.row_number().over(Window.orderBy("state_id")).alias("_number"))
    count = numbered.count()
    if not count:
        raise ValueError("no state codes to draw from")
    row = F.col("id")
    when = F.lit(run_time).cast("timestamp")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit("state_id"), row), F.lit(count)) + 1
    return spark.range(n).withColumn("_number", drawn).join(numbered, "_number").select(
        row.cast("int").alias("id"),
        _pick(FIRST_NAMES, seed, "first_name", row).alias("first_name"),
        _pick(LAST_NAMES, seed, "last_name", row).alias("last_name"),
        "state_id",
        when.alias("datetime_created"), when.alias("datetime_updated"))


def orders(spark: SparkSession, m: int, n_customers: int, seed: int,
           run_time: datetime) -> DataFrame:
    """``m`` orders, each for a customer in 0..n_customers-1 drawn uniformly."""
    if m and n_customers <= 0:
        raise ValueError("orders need at least one customer")
    row = F.col("id")
    when = F.lit(run_time).cast("timestamp")
    return spark.range(m).select(
        _uuid_like(seed, "order_id", row).alias("order_id"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("customer_id"), row), F.lit(max(n_customers, 1))).cast("int")
        .alias("customer_id"),
        _uuid_like(seed, "item_id", row).alias("item_id"),
        _pick(ITEMS, seed, "item_name", row).alias("item_name"),
        when.alias("delivered_on"), when.alias("datetime_order_placed"))
