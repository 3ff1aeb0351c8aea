"""Audits over the landed feeds: restated marts, corrections, churn and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import utc_date
from strata.operators.sequence import with_successor
from strata.operators.versions import current_as_of, timeline, usable_rows, versions
from strata.sources.feeds import CUSTOMER_ATTRIBUTES


def mart_restatement(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Mart groups whose counts differ if customers take today's state.

    Orders are counted per batch, customer and day first, so both lookups
    join small rows.
    """
    counted = (orders.groupBy("batch_label", "customer_id", utc_date("delivered_on").alias("deliver_date"))
               .agg(F.count(F.lit(1)).alias("n")))
    states = timeline(customer_feed, ["state_id"])
    then = current_as_of(counted, states, "customer_id").drop("asof_t")
    today = (states.groupBy("id").agg(F.max_by("cur", "batch_label").alias("today"))
             .withColumnRenamed("id", "customer_id"))
    zero = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("asof.state_id").alias("state_id"), F.col("n").alias("num"), zero.alias("restated")),
        F.struct(F.col("today.state_id").alias("state_id"), zero.alias("num"), F.col("n").alias("restated")))
    return (counted.join(then, ["customer_id", "batch_label"], "left").join(today, "customer_id", "left")
            .select("batch_label", "deliver_date", F.inline(both))
            .groupBy("batch_label", "deliver_date", "state_id")
            .agg(F.sum("num").alias("num_orders"), F.sum("restated").alias("restated_orders"))
            .where("num_orders <> restated_orders"))


def dimension_corrections(customer_feed: DataFrame) -> DataFrame:
    """Versions whose attributes a later batch overwrote, with old and new values."""
    values = F.struct(*CUSTOMER_ATTRIBUTES)
    sent = (usable_rows(customer_feed).groupBy("id", "datetime_updated", "batch_label")
            .agg(F.max(values).alias("new")))
    order = Window.partitionBy("id", "datetime_updated").orderBy("batch_label")
    return (sent.withColumn("previous_batch", F.lag("batch_label").over(order))
            .withColumn("old", F.lag("new").over(order))
            .where(F.col("previous_batch").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
            .select("batch_label", "id", F.col("datetime_updated").alias("valid_from"), "previous_batch",
                    *[F.col(f"{side}.{a}").alias(f"{side}_{a}") for a in CUSTOMER_ATTRIBUTES
                      for side in ("old", "new")]))


def churn_by_state(customer_feed: DataFrame) -> DataFrame:
    """Per batch, customers whose current state changed, by old and new state."""
    changed = timeline(customer_feed, ["state_id"]).where(
        F.col("prev_t").isNotNull() & ~F.col("prev.state_id").eqNullSafe(F.col("cur.state_id")))
    return (changed.groupBy("batch_label", F.col("prev.state_id").alias("old_state_id"),
                            F.col("cur.state_id").alias("new_state_id"))
            .agg(F.count(F.lit(1)).alias("customers")))


def delivery_lag(orders: DataFrame) -> DataFrame:
    """Per batch and delivery date, how long deliveries took, in seconds.

    Quantiles are values that occur.  Equal lags are counted before they are
    ordered, and the running count needs no more than one row in memory.
    """
    keys = ["batch_label", "deliver_date"]
    lag = F.unix_micros("delivered_on") - F.unix_micros("datetime_order_placed")
    lags = (orders.where("delivered_on IS NOT NULL")
            .groupBy("batch_label", utc_date("delivered_on").alias("deliver_date"), lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")))
    late = F.col("lag") >= 0
    sums = lags.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(F.when(~late, F.col("n"))), F.lit(0)).alias("early_orders"),
        F.min(F.when(late, F.col("lag"))).alias("least"), F.max(F.when(late, F.col("lag"))).alias("most"),
        F.sum(F.when(late, (F.col("lag") * F.col("n")).cast("decimal(38,0)"))).alias("total"))
    so_far = (Window.partitionBy(*keys).orderBy("lag")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (lags.where(late).withColumn("up_to", F.sum("n").over(so_far))
              .join(sums.select(*keys, "orders"), keys)
              .groupBy(*keys).agg(F.min(F.expr("IF(2 * up_to >= orders, lag, NULL)")).alias("half"),
                                  F.min(F.expr("IF(10 * up_to >= 9 * orders, lag, NULL)")).alias("tenths")))
    second = F.lit(1e6)
    return sums.join(ranked, keys, "left").select(
        *keys, "orders", "early_orders", (F.col("least") / second).alias("min_lag"),
        (F.col("total").cast("double") / F.nullif(F.col("orders"), F.lit(0)) / second).alias("mean_lag"),
        (F.col("half") / second).alias("median_lag"), (F.col("tenths") / second).alias("p90_lag"),
        (F.col("most") / second).alias("max_lag"))


def orders_as_placed(orders: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Every order once, with the customer's version valid when it was placed."""
    keys = ["order_id", "customer_id", "item_id", "datetime_order_placed"]
    delivered = F.when(F.col("delivered_on").isNotNull(), F.struct("batch_label", "delivered_on"))
    once = orders.where("order_id IS NOT NULL").groupBy(*keys).agg(
        F.max(delivered)["delivered_on"].alias("delivered_on"),
        F.min("batch_label").alias("first_batch"), F.max("batch_label").alias("last_batch"))
    known = with_successor(versions(customer_feed, ["state_id"]), "id", "datetime_updated", "_until").select(
        F.col("id").alias("_id"), F.col("datetime_updated").alias("version_from"), "_until", "state_id")
    valid = ((F.col("customer_id") == F.col("_id")) & (F.col("version_from") <= F.col("datetime_order_placed"))
             & (F.col("_until").isNull() | (F.col("datetime_order_placed") < F.col("_until"))))
    return once.join(known, valid, "left").select(
        *keys, "delivered_on", "first_batch", "last_batch", "version_from", "state_id")


def late_batches(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Per batch, the share of orders placed before its window, and what they touch.

    A window runs from the next smaller cutoff to the batch's own; the first has no
    start.  ``mart_days`` are the delivery dates of the early orders, ``home_batches``
    the batches in whose windows they were placed.  Orders and windows meet on the
    calendar months they share.
    """
    cutoffs = calendar.select("cutoff_at").distinct()
    # One row per scheduled batch, so one task can order them.
    starts = cutoffs.withColumn("start", F.lag("cutoff_at").over(Window.orderBy("cutoff_at")))
    windows = calendar.select("batch_label", "cutoff_at").join(starts, "cutoff_at")
    placed, first = F.col("datetime_order_placed"), calendar.select(F.min("cutoff_at")).scalar()
    early = (orders.join(windows, "batch_label").where(placed < F.col("start"))
             .select("batch_label", utc_date("delivered_on").alias("day"), placed,
                     F.trunc(F.greatest(placed, first), "month").alias("month")))
    homes = windows.select(
        F.col("batch_label").alias("home"), "start", "cutoff_at",
        F.explode(F.sequence(F.trunc(F.coalesce("start", "cutoff_at"), "month"), F.trunc("cutoff_at", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    inside = (F.col("start").isNull() | (placed >= F.col("start"))) & (placed < F.col("cutoff_at"))
    found = early.join(homes, "month").where(inside).groupBy("batch_label").agg(
        F.sort_array(F.collect_set("day")).alias("mart_days"), F.sort_array(F.collect_set("home")).alias("home_batches"))
    counts = orders.join(windows, "batch_label").groupBy("batch_label").agg(
        F.count("*").alias("orders"), F.count_if(placed < F.col("start")).alias("early_orders"))
    rows = calendar.select("batch_label").join(counts, "batch_label", "left").join(found, "batch_label", "left")
    return rows.select(
        "batch_label", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("orders", "early_orders")],
        (F.col("early_orders") / F.col("orders")).alias("early_share"),
        F.coalesce("mart_days", F.array().cast("array<date>")).alias("mart_days"),
        F.coalesce("home_batches", F.array().cast("array<string>")).alias("home_batches"))


def order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each month."""
    month = F.trunc(utc_date("datetime_order_placed"), "month")
    active = orders.where("customer_id IS NOT NULL").select("customer_id", month.alias("order_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", "order_month").agg(F.count("*").alias("customers"))
    # Every customer of a cohort orders in its first month.
    sizes = counts.where("order_month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn("retained", F.col("customers") / F.col("cohort_size"))
