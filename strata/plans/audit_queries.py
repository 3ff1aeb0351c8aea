"""Audit jobs over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import audits
from strata.session import pin_utc
from strata.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    pin_utc(spark)
    return Feeds.in_folder(folder)


def mart_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Mart groups that today's customer states would change."""
    f = _feeds(spark, folder)
    return audits.mart_restatement(f.orders(spark), f.customers(spark))


def dimension_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions that a later batch overwrote in place."""
    return audits.dimension_corrections(_feeds(spark, folder).customers(spark))


def customer_churn_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose current state changed with a batch."""
    return audits.churn_by_state(_feeds(spark, folder).customers(spark))


def order_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Time from placement to delivery, per batch and delivery date."""
    return audits.delivery_lag(_feeds(spark, folder).orders(spark))


def orders_as_placed(spark: SparkSession, folder: str) -> DataFrame:
    """Every order once, with its customer's state when it was placed."""
    f = _feeds(spark, folder)
    return audits.orders_as_placed(f.orders(spark), f.customers(spark))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that landed after the batch they belong to, and the marts they touch."""
    f = _feeds(spark, folder)
    return audits.late_batches(f.calendar(spark), f.orders(spark))


def order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention: customers by first month, and how many order in each later one."""
    return audits.order_cohorts(_feeds(spark, folder).orders(spark))
