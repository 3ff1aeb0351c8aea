"""The customer and order warehouse as layers of a batch job.

* **bronze** - the batch's customer and order feed rows;
* **silver** - its customers folded into the type-2 dimension, its orders keyed to the
  versions that are current as of the batch;
* **gold** - its facts counted per delivery date and customer state as of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dimension import check_source_versions, current_customers, fold
from strata.operators.facts import key_facts, mart_from_facts
from strata.operators.versions import usable_rows
from strata.plans.pipeline import Batch, Layer, together
from strata.sources.feeds import CUSTOMER_COLUMNS, ORDER_COLUMNS, Feeds
from strata.sources.tables import CUSTOMER, DIM_CUSTOMER, FCT_ORDERS, LAYER_TABLES, ORDERS


def current_as_of(batch: Batch, dimension: DataFrame, orders: DataFrame) -> DataFrame:
    """The versions of the orders' customers that are current after the batch.

    The newest batch finds them in the dimension.  An older one that runs again
    resolves its customers from the stored batches up to it, so it finds what it
    found the first time.
    """
    customers = orders.select(F.col("customer_id").alias("id")).distinct()
    folded = batch.batches(FCT_ORDERS)
    if not folded or batch.label >= folded[-1]:
        return dimension.where("current").join(customers, "id", "left_semi")
    known = [label for label in folded if label < batch.label] + [batch.label]
    sent = batch.stored(CUSTOMER).where(F.col("partition").isin(known)).withColumnRenamed("partition", "batch_label")
    return current_customers(sent.join(customers, "id", "left_semi"))


def sales_layers(feeds: Feeds) -> tuple[Layer, ...]:
    """Bronze, silver and gold over the landed feeds."""

    def bronze(batch: Batch, _: dict[str, DataFrame]) -> dict[str, DataFrame]:
        own = F.col("batch_label") == batch.label
        return {"customer": feeds.customers(batch.spark).where(own).select(*CUSTOMER_COLUMNS),
                "orders": feeds.orders(batch.spark).where(own).select(*ORDER_COLUMNS)}

    def silver(batch: Batch, inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        incoming = usable_rows(inputs["customer"]).withColumn("batch_label", F.lit(batch.label))
        changes = fold(batch.stored_near(DIM_CUSTOMER, incoming), incoming, one_task=batch.wh.is_small(DIM_CUSTOMER))
        dimension, _ = together(lambda: batch.write(DIM_CUSTOMER, changes), lambda: check_source_versions(incoming))
        current = current_as_of(batch, dimension, inputs["orders"])
        return {"dim_customer": dimension, "fct_orders": key_facts(inputs["orders"], current)}

    def gold(batch: Batch, inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        facts = inputs["fct_orders"]
        return {"sales_mart": mart_from_facts(facts, current_as_of(batch, inputs["dim_customer"], facts))}

    return (Layer("bronze", LAYER_TABLES["bronze"], bronze),
            Layer("silver", LAYER_TABLES["silver"], silver, inputs=(CUSTOMER.name, ORDERS.name)),
            Layer("gold", LAYER_TABLES["gold"], gold, inputs=(DIM_CUSTOMER.name, FCT_ORDERS.name)))
