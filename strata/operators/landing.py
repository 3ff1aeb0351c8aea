"""Profiles of what landed: per-batch counts, repeated and re-sent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """(batch, order_id) pairs landing more than once in the batch.

    Only keys are shuffled to find repeated ones; ``identical`` then compares whole
    rows of those.  All copies are equal exactly when the smallest and greatest row
    (under a total order that ranks NULLs) are equal NULL-safely.
    """
    keys = ["batch_label", "order_id"]
    repeated = (orders.where(F.col("order_id").isNotNull()).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    row = F.struct(*[F.col(c) for c in orders.columns])
    return (orders.select(*keys, row.alias("_row")).join(repeated, keys).groupBy(*keys, "copies")
            .agg(F.min("_row").eqNullSafe(F.max("_row")).alias("identical")))


def resent_orders(orders: DataFrame) -> DataFrame:
    """Orders landing in more than one batch, and whether delivery info changed.

    Counted in two partial-aggregate steps, (order, batch) then order, so an
    order repeated many times in one batch costs one row.  More than one
    distinct ``delivered_on`` (NULL counting as a value) means the smallest
    and greatest differ, or a NULL sits beside a value.
    """
    per_batch = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "batch_label")
                 .agg(F.min("delivered_on").alias("_lo"), F.max("delivered_on").alias("_hi"),
                      F.count_if(F.col("delivered_on").isNull()).alias("_nulls"),
                      F.count(F.lit(1)).alias("_rows")))
    agg = per_batch.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_label").alias("first_batch"), F.max("batch_label").alias("last_batch"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.sum("_nulls").alias("_nulls"), F.sum("_rows").alias("_rows"))
    has_null = F.col("_nulls") > 0
    has_value = F.col("_nulls") < F.col("_rows")
    changed = (F.col("_lo") != F.col("_hi")) | (has_null & has_value)
    return agg.where(F.col("batches") > 1).select(
        "order_id", F.col("batches").cast("long").alias("batches"), "first_batch", "last_batch",
        F.coalesce(changed, F.lit(False)).alias("delivery_changed"))


def batch_landing_counts(calendar: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows and distinct ids landed per scheduled batch, zeros for empty batches."""
    c = customers.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("customer_rows"), F.count_distinct("id").alias("customer_ids"))
    o = orders.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("order_ids"))
    out = calendar.select("batch_label", "cutoff_at").join(c, "batch_label", "left").join(o, "batch_label", "left")
    return out.select(
        "batch_label", "cutoff_at",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ("customer_rows", "order_rows", "customer_ids", "order_ids")])


def newest_batch(df: DataFrame, label: str = "batch_label") -> DataFrame:
    """Rows of the greatest label (string order), as a scalar-subquery filter.

    On a table partitioned by the label this prunes every older partition.
    """
    return df.where(F.col(label) == df.select(F.max(label)).scalar())


def mart_reconciliation(calendar: DataFrame, orders: DataFrame, mart: DataFrame) -> DataFrame:
    """Per scheduled batch: landed order rows against the mart's groups and total."""
    landed = orders.groupBy("batch_label").agg(F.count(F.lit(1)).alias("order_rows"))
    totals = mart.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("mart_rows"), F.sum("num_orders").alias("mart_orders"))
    out = calendar.select("batch_label").join(landed, "batch_label", "left").join(totals, "batch_label", "left")
    filled = out.select("batch_label", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                         for n in ("order_rows", "mart_rows", "mart_orders")])
    return filled.withColumn("balanced", F.col("order_rows") == F.col("mart_orders"))
