"""Synthetic feeds sized like the landed ones, for load tests and demos."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import pin_utc
from strata.sources import synthetic
from strata.sources.feeds import Feeds

DEFAULT_SEED = 42
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _customer_count(feeds: Feeds, spark: SparkSession) -> int:
    return feeds.customers(spark).where(F.col("id").isNotNull()).select(F.count_distinct("id")).first()[0]


def _state_codes(feeds: Feeds, spark: SparkSession) -> DataFrame:
    """The feed's distinct state codes (state_id), trimmed and upper-cased."""
    return (feeds.customers(spark).select(F.upper(F.trim("state_id")).alias("state_id"))
            .where(F.col("state_id") != "").distinct())


def gen_customers(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                  run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """As many synthetic customers as the feed has distinct ids."""
    pin_utc(spark)
    feeds = Feeds.in_folder(folder)
    return synthetic.customers(spark, _customer_count(feeds, spark), _state_codes(feeds, spark),
                               seed, run_time)


def gen_orders(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
               run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """As many synthetic orders as the order feed has rows, over the synthetic customers."""
    pin_utc(spark)
    feeds = Feeds.in_folder(folder)
    return synthetic.orders(spark, feeds.orders(spark).count(), _customer_count(feeds, spark),
                            seed, run_time)
