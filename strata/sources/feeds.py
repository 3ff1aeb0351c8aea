"""The landed feeds and the two small control tables, read with fixed schemas.

Nothing is inferred: each feed is read with the schema below, so a file
with a drifted column type fails the read instead of silently changing
the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_FEED_SCHEMA = (
    "id BIGINT, first_name STRING, last_name STRING, state_id STRING, "
    "datetime_created TIMESTAMP, datetime_updated TIMESTAMP, "
    "batch_label STRING, landed_at TIMESTAMP"
)
ORDER_FEED_SCHEMA = (
    "order_id STRING, customer_id BIGINT, item_id STRING, item_name STRING, "
    "delivered_on TIMESTAMP, datetime_order_placed TIMESTAMP, "
    "batch_label STRING, landed_at TIMESTAMP"
)
CUSTOMER_REMOVALS_SCHEMA = "id BIGINT, removed_at TIMESTAMP, batch_label STRING, landed_at TIMESTAMP"
BATCH_CALENDAR_SCHEMA = "batch_label STRING, cutoff_at TIMESTAMP"
EXPECTATION_SUITES_SCHEMA = (
    "suite STRING, layer STRING, expectation_type STRING, column_name STRING, notes STRING"
)

CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "state_id",
                    "datetime_created", "datetime_updated"]
ORDER_COLUMNS = ["order_id", "customer_id", "item_id", "item_name",
                 "delivered_on", "datetime_order_placed"]
# Customer attributes a dimension version carries besides its key and time.
CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "state_id", "datetime_created"]


@dataclass(frozen=True)
class Feeds:
    """Locations of the feed tables; one Parquet dataset per table."""

    customer_feed: str
    order_feed: str
    batch_calendar: str
    expectation_suites: str
    customer_removals: str

    @classmethod
    def in_folder(cls, folder: str) -> "Feeds":
        folder = folder.rstrip("/")
        return cls(
            customer_feed=f"{folder}/customer_feed.parquet",
            order_feed=f"{folder}/order_feed.parquet",
            batch_calendar=f"{folder}/batch_calendar.parquet",
            expectation_suites=f"{folder}/expectation_suites.parquet",
            customer_removals=f"{folder}/customer_removals.parquet",
        )

    def customers(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CUSTOMER_FEED_SCHEMA).parquet(self.customer_feed)

    def orders(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ORDER_FEED_SCHEMA).parquet(self.order_feed)

    def removals(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CUSTOMER_REMOVALS_SCHEMA).parquet(self.customer_removals)

    def calendar(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BATCH_CALENDAR_SCHEMA).parquet(self.batch_calendar)

    def suites(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(EXPECTATION_SUITES_SCHEMA).parquet(self.expectation_suites)


def batch_labels(calendar: DataFrame) -> list[str]:
    """The scheduled labels in order.

    The schedule is a small control table (a couple of rows per month), so
    its labels come to the driver to sequence batch runs.
    """
    rows = (calendar.select("batch_label").where("batch_label IS NOT NULL")
            .distinct().orderBy("batch_label").collect())
    return [r.batch_label for r in rows]
