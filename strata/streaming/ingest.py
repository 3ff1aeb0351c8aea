"""Ingest feed files as they land, with progress kept across restarts.

* :func:`ingest_orders` adds landed order files to the warehouse's bronze
  orders, each exactly once however often the stream is stopped and restarted.
* :func:`fold_customers` folds landed customer files into the SCD2
  dimension from ``foreachBatch``.  The fold is idempotent - folding rows
  the dimension already holds changes nothing - so a micro-batch replayed
  after a crash leaves the same dimension.

Both read with an explicit schema, take files oldest first, and run as
``availableNow`` triggers: each call processes what has landed and stops,
which is how a scheduled ingestion job runs; a continuous deployment
would pass a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimension import fold
from strata.sources import publish
from strata.sources.feeds import CUSTOMER_FEED_SCHEMA, ORDER_COLUMNS, ORDER_FEED_SCHEMA
from strata.sources.tables import DIM_CUSTOMER, ORDERS, Warehouse


def _landed(spark: SparkSession, schema: str, landing: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing))


def ingest_orders(wh: Warehouse, landing: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Add every not yet ingested order file under ``landing`` to the warehouse's orders.

    The warehouse stores the number of the last micro-batch together with its rows, so
    one that runs again after a stop adds nothing.  Numbers belong to ``checkpoint``:
    another stream needs another folder.
    """
    def add(rows: DataFrame, number: int) -> None:
        if wh.marks().get(checkpoint, -1) >= number:
            return
        new = publish.stamp(rows, F.col("batch_label")).select(*ORDERS.column_names).persist()
        labels = [r[0] for r in new.select("partition").distinct().collect()]
        batches = wh.table(ORDERS).where(F.col("partition").isin(labels)).unionByName(new)
        wh.switch([publish.write_batches(wh, ORDERS, batches)], {checkpoint: number})
        new.unpersist()

    query = (_landed(wh.spark, ORDER_FEED_SCHEMA, landing, files_per_trigger)
             .writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def fold_customers(wh: Warehouse, landing: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Fold every not yet processed customer file under ``landing`` into the dimension."""
    spark = wh.spark

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            label = batch.select(F.max("batch_label")).first()[0]
            publish.upsert(wh, DIM_CUSTOMER, publish.stamp(fold(wh.table(DIM_CUSTOMER), batch), label))
        finally:
            batch.unpersist()

    query = (_landed(spark, CUSTOMER_FEED_SCHEMA, landing, files_per_trigger)
             .writeStream.foreachBatch(fold_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
