"""Customer versions and their per-batch timeline.

A *version* of a customer is a distinct ``(id, datetime_updated)``.  When
several batches send the same version, the newest batch's attributes win
(a later batch corrects a version in place).

The *timeline* has one row per (customer, batch that sent it rows) and
records which version is current after that batch and with which
attributes.  Pre-aggregating to that grain bounds every per-customer
window by the number of batches, however many rows a hot customer sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.feeds import CUSTOMER_ATTRIBUTES

KEY_COLUMNS = ["id", "datetime_updated"]


def usable_rows(feed: DataFrame) -> DataFrame:
    """Customer rows that can become versions: id and update time both present."""
    return feed.where(F.col("id").isNotNull() & F.col("datetime_updated").isNotNull())


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Customer rows quarantined for a missing id or update time, with the reason."""
    return (feed.where(F.col("id").isNull() | F.col("datetime_updated").isNull())
            .withColumn("reason", F.when(F.col("id").isNull(), F.lit("null_id"))
                        .otherwise(F.lit("null_datetime_updated"))))


def _newest(label: str, columns: list[str]) -> Column:
    # max over a struct led by the batch label: the newest batch's values;
    # ties (copies within a batch) are identical, and the struct order keeps
    # the choice deterministic regardless.
    return F.max(F.struct(F.col(label).alias("_label"), *[F.col(c) for c in columns]))


def versions(feed: DataFrame, attributes: list[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """One row per distinct (id, datetime_updated) of the usable rows.

    Columns: id, datetime_updated, attributes from the newest batch that sent
    the version, ``attrs_label`` (that batch) and ``first_label`` (the batch
    that first sent it).  A partial aggregate, so repeated copies collapse
    map-side before the shuffle.
    """
    agg = (usable_rows(feed).groupBy(*KEY_COLUMNS)
           .agg(_newest("batch_label", attributes).alias("_n"),
                F.min("batch_label").alias("first_label")))
    return agg.select(*KEY_COLUMNS,
                      *[F.col(f"_n.{a}").alias(a) for a in attributes],
                      F.col("_n._label").alias("attrs_label"), "first_label")


def timeline(feed: DataFrame, attributes: list[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Per (id, batch_label) that sent usable rows: the current version after that batch.

    Columns: id, batch_label, ``cur_t`` (greatest update time sent so far),
    ``cur`` (struct of that version's attributes as last sent), and
    ``prev_t`` / ``prev`` (the same before this batch; NULL for the first).
    """
    per_batch = (usable_rows(feed).groupBy("id", "batch_label")
                 .agg(F.max(F.struct(F.col("datetime_updated").alias("t"),
                                     *[F.col(a) for a in attributes])).alias("_top")))
    upto = (Window.partitionBy("id").orderBy("batch_label")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_max = per_batch.withColumn("cur_t", F.max("_top.t").over(upto))
    attrs = F.struct(*[F.col(f"_top.{a}").alias(a) for a in attributes])
    # The newest batch whose top version is the running maximum holds the
    # current attributes: after it no batch sent that version again.
    state = with_max.withColumn(
        "cur", F.last(F.when(F.col("_top.t") == F.col("cur_t"), attrs), ignorenulls=True).over(upto))
    ordered = Window.partitionBy("id").orderBy("batch_label")
    return state.select(
        "id", "batch_label", "cur_t", "cur",
        F.lag("cur_t").over(ordered).alias("prev_t"),
        F.lag("cur").over(ordered).alias("prev"))


def current_as_of(keys: DataFrame, states: DataFrame, key: str = "id",
                  label: str = "batch_label") -> DataFrame:
    """As-of lookup: for each distinct (key, label) the timeline state at or before it.

    ``keys`` holds (key, label) pairs (for example the customers ordering in
    each batch); ``states`` is :func:`timeline`.  Both are unioned and a
    running ``last`` carries the newest state forward.  Each key's window
    holds at most two rows per batch, so hot keys stay small.
    Returns key, label, ``asof_t`` and ``asof`` (attributes struct), NULL
    when the key has no usable row in any batch up to the label.
    """
    wanted = (keys.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(label).alias("batch_label")).distinct()
        .select("id", "batch_label", F.lit(1).alias("_kind"),
                F.lit(None).cast(states.schema["cur_t"].dataType).alias("cur_t"),
                F.lit(None).cast(states.schema["cur"].dataType).alias("cur")))
    known = states.select("id", "batch_label", F.lit(0).alias("_kind"), "cur_t", "cur")
    upto = (Window.partitionBy("id").orderBy("batch_label", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = wanted.unionByName(known).select(
        "id", "batch_label", "_kind",
        F.last("cur_t", ignorenulls=True).over(upto).alias("asof_t"),
        F.last("cur", ignorenulls=True).over(upto).alias("asof"))
    return (carried.where(F.col("_kind") == 1)
            .select(F.col("id").alias(key), F.col("batch_label").alias(label), "asof_t", "asof"))
