"""Order, mart and landing jobs over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import facts, landing
from strata.operators.quality import Check, evaluate
from strata.session import pin_utc
from strata.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    pin_utc(spark)
    return Feeds.in_folder(folder)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed order keyed to its customer's current version as of its batch."""
    f = _feeds(spark, folder)
    return facts.fact_orders(f.orders(spark), f.customers(spark))


def fact_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with today's state of the version they are keyed to."""
    f = _feeds(spark, folder)
    return facts.fact_enrich(f.orders(spark), f.customers(spark))


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's orders per delivery date and customer state as of the batch."""
    f = _feeds(spark, folder)
    return facts.sales_mart(f.orders(spark), f.customers(spark))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled batch, landed order rows against the mart's totals."""
    f = _feeds(spark, folder)
    orders = f.orders(spark)
    mart = facts.sales_mart(orders, f.customers(spark))
    return landing.mart_reconciliation(f.calendar(spark), orders, mart)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer is NULL or not yet known in their batch."""
    f = _feeds(spark, folder)
    return facts.orphan_orders(f.orders(spark), f.customers(spark))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids landing more than once within one batch."""
    return landing.duplicate_order_ids(_feeds(spark, folder).orders(spark))


def resent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders landing again in later batches, and whether delivery changed."""
    return landing.resent_orders(_feeds(spark, folder).orders(spark))


def batch_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and ids landed per scheduled batch in each feed."""
    f = _feeds(spark, folder)
    return landing.batch_landing_counts(f.calendar(spark), f.customers(spark), f.orders(spark))


def latest_batch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The landed orders of the newest batch only."""
    return landing.newest_batch(_feeds(spark, folder).orders(spark))


def latest_batch_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The newest batch's orders per state and delivery date, straight from the feeds."""
    f = _feeds(spark, folder)
    newest = landing.newest_batch(f.orders(spark))
    mart = facts.sales_mart(newest, f.customers(spark))
    return mart.select("state_id", F.col("deliver_date").alias("delivery_date"), "num_orders")


def _per_batch_check(calendar: DataFrame, rows: DataFrame, check: Check) -> DataFrame:
    results = evaluate(check, rows, by=["batch_label"])
    return (calendar.select("batch_label").join(results, "batch_label", "left")
            .select("batch_label",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce(F.col("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_count"),
                    F.coalesce(F.col("success"), F.lit(True)).alias("success")))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled batch, the bronze customer check: rows without an id."""
    f = _feeds(spark, folder)
    return _per_batch_check(f.calendar(spark), f.customers(spark),
                            Check("customer", "bronze", "not_null", "id"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled batch, the bronze order check: rows whose order id repeats."""
    f = _feeds(spark, folder)
    return _per_batch_check(f.calendar(spark), f.orders(spark),
                            Check("orders", "bronze", "unique", "order_id"))
