"""Orders per item: a second batch job, made of its own layers.

It runs, checks and publishes as the sales warehouse does and shows what a job needs:
table specs, and one function per layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.pipeline import Batch, Layer
from strata.sources.feeds import ORDER_COLUMNS, Feeds
from strata.sources.tables import ORDERS, REPLACE_PARTITION, UPSERT, TableSpec

DIM_ITEM = TableSpec("dim_item", "silver", "item_id STRING, first_batch STRING",
                     keys=("item_id",), mode=UPSERT, bucket_by="item_id")
ITEM_MART = TableSpec("item_mart", "gold",
                      "item_id STRING, num_orders BIGINT, delivered_orders BIGINT, first_batch STRING",
                      keys=("item_id", "partition"), mode=REPLACE_PARTITION)
TABLES = (ORDERS, DIM_ITEM, ITEM_MART)


def item_layers(feeds: Feeds) -> tuple[Layer, ...]:
    """The batch's orders, the items with the first batch that had them, and orders per item."""

    def bronze(batch: Batch, _: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"orders": feeds.orders(batch.spark).where(F.col("batch_label") == batch.label).select(*ORDER_COLUMNS)}

    def silver(batch: Batch, inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        items = batch.keep(inputs["orders"].select("item_id").distinct())
        known = batch.stored_near(DIM_ITEM, items).select("item_id", "first_batch")
        new = items.join(known, "item_id", "left").where(F.col("first_batch").isNull() | (F.col("first_batch") > batch.label))
        return {"dim_item": new.select("item_id", F.lit(batch.label).alias("first_batch"))}

    def gold(batch: Batch, inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        counts = inputs["orders"].groupBy("item_id").agg(
            F.count("*").alias("num_orders"), F.count("delivered_on").alias("delivered_orders"))
        return {"item_mart": counts.join(inputs["dim_item"].select("item_id", "first_batch"), "item_id")}

    return (Layer("bronze", (ORDERS,), bronze), Layer("silver", (DIM_ITEM,), silver, inputs=("orders",)),
            Layer("gold", (ITEM_MART,), gold, inputs=("orders", "dim_item")))
