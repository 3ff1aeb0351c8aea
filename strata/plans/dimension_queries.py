"""Customer-dimension jobs over the landed customer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dimension as dim
from strata.operators.versions import rejected_rows
from strata.session import pin_utc
from strata.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    pin_utc(spark)
    return Feeds.in_folder(folder)


def scd2_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Fold every customer batch, in label order, into a type-2 dimension."""
    return dim.scd2_dimension(_feeds(spark, folder).customers(spark))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current version after all batches."""
    return dim.current_customers(_feeds(spark, folder).customers(spark))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate key of every distinct (id, update time) in the feed."""
    return dim.surrogate_keys(_feeds(spark, folder).customers(spark))


def rejected_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows quarantined because their id or update time is missing."""
    return rejected_rows(_feeds(spark, folder).customers(spark))


def customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's version valid at every scheduled batch cutoff."""
    feeds = _feeds(spark, folder)
    return dim.customer_as_of(feeds.customers(spark), feeds.calendar(spark))


def dimension_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant counts of the dimension built over all batches."""
    return dim.dimension_integrity(dim.scd2_dimension(_feeds(spark, folder).customers(spark)))


def changes_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, incoming rows that supersede no current version."""
    return dim.changes_unmatched(_feeds(spark, folder).customers(spark))


def changes_superseding(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, incoming rows strictly newer than the current version."""
    return dim.changes_superseding(_feeds(spark, folder).customers(spark))


def changes_expired(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the current versions that newer incoming rows close."""
    return dim.changes_expired(_feeds(spark, folder).customers(spark))


def change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, every dimension change the batch implies, tagged by kind."""
    return dim.change_set(_feeds(spark, folder).customers(spark))


def stale_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, incoming rows older than the customer's current version."""
    return dim.stale_rows(_feeds(spark, folder).customers(spark))


def state_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per state code (verbatim; NULL is its own group)."""
    current = dim.current_customers(_feeds(spark, folder).customers(spark))
    return current.groupBy("state_id").agg(F.count(F.lit(1)).alias("customers"))


def close_removed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension over all batches, with versions ended by removal notices."""
    f = _feeds(spark, folder)
    return dim.close_removed_customers(f.customers(spark), f.removals(spark))
