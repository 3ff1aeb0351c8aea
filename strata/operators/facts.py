"""Order facts keyed to customer versions, and the per-batch sales mart.

An order of batch B is keyed to its customer's version that is current
after folding every batch up to B: the greatest update time sent so far,
with the newest attributes sent for it.  The lookup runs on the distinct
(customer, batch) pairs of the orders, never on the order rows, so its
size is bounded by customers x batches and a hot customer costs one row
per batch.  Only the final equi-join touches every order row; AQE splits
a hot customer's partition there or broadcasts the lookup when it is
measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key, utc_date
from strata.operators.versions import current_as_of, timeline
from strata.sources.feeds import ORDER_COLUMNS

FACT_COLUMNS = ORDER_COLUMNS + ["customer_surrogate_id"]


def customer_lookup(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Per distinct (customer_id, batch_label) of the orders: the current version then.

    Columns: customer_id, batch_label, ``asof_t``, ``customer_surrogate_id``
    and ``state_id`` (NULL when the customer has no usable row up to the batch).
    """
    resolved = current_as_of(orders.select("customer_id", "batch_label"),
                             timeline(customer_feed), key="customer_id")
    return resolved.select(
        "customer_id", "batch_label", "asof_t",
        surrogate_key(F.col("customer_id"), F.col("asof_t")).alias("customer_surrogate_id"),
        F.col("asof.state_id").alias("state_id"))


def fact_orders(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Every order row (repeats kept) with its customer's surrogate key as of its batch."""
    lookup = customer_lookup(orders, customer_feed).select(
        "customer_id", "batch_label", "customer_surrogate_id")
    return orders.join(lookup, ["customer_id", "batch_label"], "left").select(
        "batch_label", *FACT_COLUMNS)


def fact_enrich(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Facts with today's state of the version they are keyed to.

    A fact keyed to a version that is no longer current gets no state.
    Matching (id, version time) is matching the surrogate key, which is a
    function of the pair.
    """
    lookup = customer_lookup(orders, customer_feed)
    latest = (timeline(customer_feed).groupBy("id")
              .agg(F.max(F.struct("batch_label", "cur_t", F.col("cur.state_id").alias("state_id"))).alias("_l"))
              .select(F.col("id").alias("customer_id"), F.col("_l.cur_t").alias("_final_t"),
                      F.col("_l.state_id").alias("_final_state")))
    keyed = lookup.join(latest, "customer_id", "left").select(
        "customer_id", "batch_label", "customer_surrogate_id",
        F.when(F.col("asof_t") == F.col("_final_t"), F.col("_final_state")).alias("state_id"))
    return orders.join(keyed, ["customer_id", "batch_label"], "left").select(
        "batch_label", "order_id", "customer_surrogate_id", utc_date("delivered_on").alias("deliver_date"), "state_id")


def sales_mart(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Orders per (batch, delivery date, customer state as of the batch).

    Orders are first counted per (batch, customer, date), so the join sees
    one row per customer and day instead of one per order.
    """
    counted = (orders.groupBy("batch_label", "customer_id", utc_date("delivered_on").alias("deliver_date"))
               .agg(F.count(F.lit(1)).alias("_n")))
    lookup = customer_lookup(orders, customer_feed).select("customer_id", "batch_label", "state_id")
    return (counted.join(lookup, ["customer_id", "batch_label"], "left")
            .groupBy("batch_label", "deliver_date", "state_id")
            .agg(F.sum("_n").alias("num_orders")))


def orphan_orders(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Orders whose customer is NULL or unknown as of their batch, with the reason."""
    lookup = customer_lookup(orders, customer_feed).select("customer_id", "batch_label", "asof_t")
    joined = orders.join(lookup, ["customer_id", "batch_label"], "left")
    return (joined.where(F.col("customer_id").isNull() | F.col("asof_t").isNull())
            .select(*ORDER_COLUMNS, "batch_label", "landed_at",
                    F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
                    .otherwise(F.lit("unknown_customer")).alias("reason")))


def mart_from_facts(facts: DataFrame, current_dimension: DataFrame) -> DataFrame:
    """The gold count: facts joined to current versions on the surrogate key.

    ``current_dimension`` must hold only versions that are current as of the batch.  A fact keyed to a
    closed version (or to no version) counts under a NULL state.
    """
    counted = (facts.groupBy("customer_surrogate_id", utc_date("delivered_on").alias("deliver_date"))
               .agg(F.count(F.lit(1)).alias("_n")))
    states = current_dimension.select("customer_surrogate_id", "state_id")
    return (counted.join(states, "customer_surrogate_id", "left")
            .groupBy("deliver_date", "state_id").agg(F.sum("_n").alias("num_orders")))


def key_facts(orders: DataFrame, current_dimension: DataFrame) -> DataFrame:
    """Key one batch's orders to the current dimension rows (unknown customers get NULL)."""
    keys = current_dimension.select(F.col("id").alias("customer_id"), "customer_surrogate_id")
    return orders.join(keys, "customer_id", "left").select(*FACT_COLUMNS)
