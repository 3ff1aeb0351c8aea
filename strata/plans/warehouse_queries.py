"""Jobs that run the gated warehouse over the scheduled batches.

Each job builds a fresh warehouse (tables under a new folder of the
cluster's shared checkpoint folder, in a new catalog database), runs the
batches the way the scheduled job would, and returns a table read back
from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimension import DIMENSION_COLUMNS
from strata.operators.quality import checks_from_suites
from strata.plans import item_sales, upkeep
from strata.plans.pipeline import BatchJob, Interrupted, replay
from strata.plans.sales import sales_layers
from strata.session import new_database_name, new_run_dir, pin_utc
from strata.sources import publish
from strata.sources.feeds import CUSTOMER_COLUMNS, ORDER_COLUMNS, Feeds, batch_labels
from strata.sources.tables import (ALL_TABLES, CUSTOMER, DIM_CUSTOMER, FCT_ORDERS, LAYER_TABLES, ORDERS, RUN_LEDGER,
                                   SALES_MART, SERVING, UPSERT, VALIDATION_RESULTS, TableSpec, Warehouse)


class _Run:
    """Feeds, checks, schedule and a fresh warehouse for one job."""

    def __init__(self, spark: SparkSession, folder: str, purpose: str, layers=sales_layers, tables=None):
        pin_utc(spark)
        self.spark = spark
        self.feeds = Feeds.in_folder(folder)
        self.checks = checks_from_suites(self.feeds.suites(spark))
        self.labels = batch_labels(self.feeds.calendar(spark))
        self.layers = layers(self.feeds)
        self.wh = Warehouse(spark, new_run_dir(spark, purpose), new_database_name("strata"))
        self.wh.create(*[tables] if tables else [])

    def replay(self, labels: list[str] | None = None, step_hook=None, resume: bool = False):
        job = BatchJob(self.wh, self.layers, self.checks, step_hook)
        return replay(job, self.labels if labels is None else labels, resume)


_REPLAYS: dict[tuple, tuple[_Run, list]] = {}


def replayed(spark: SparkSession, folder: str) -> tuple[_Run, list]:
    """A warehouse after a full gated replay of ``folder``'s schedule, with its reports.

    Replaying every batch is the expensive part of the jobs below, and
    their results are all read from the same end state, so one replay per
    session and state of the input files is shared.  It is rebuilt when a
    feed's files change or its catalog entries are gone.
    """
    feeds = Feeds.in_folder(folder)
    files = [df.agg(F.count_distinct("_metadata.file_path"), F.max("_metadata.file_modification_time"),
                    F.count("*")).first()
             for df in (feeds.customers(spark), feeds.orders(spark), feeds.calendar(spark), feeds.suites(spark))]
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), *map(tuple, files))
    cached = _REPLAYS.get(key)
    if cached and spark.catalog.databaseExists(cached[0].wh.database):
        return cached
    run = _Run(spark, folder, "replay")
    reports = run.replay()
    _REPLAYS[key] = (run, reports)
    return run, reports


def replayed_copy(spark: SparkSession, folder: str, purpose: str) -> _Run:
    """The same warehouse for a job that changes it, copied to a folder of its own."""
    source = replayed(spark, folder)[0]
    run = _Run(spark, folder, purpose)
    publish.copy_tables(source.wh, run.wh, ALL_TABLES)
    return run


def _dimension(wh: Warehouse) -> DataFrame:
    return wh.table(DIM_CUSTOMER).select(*DIMENSION_COLUMNS)


def _mart(wh: Warehouse) -> DataFrame:
    return wh.table(SALES_MART).select("deliver_date", "state_id", "num_orders", "partition")


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every scheduled batch through the gated warehouse; the final dimension."""
    run, _ = replayed(spark, folder)
    return _dimension(run.wh)


def validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored check results of a full gated replay, one row per batch and check."""
    run, _ = replayed(spark, folder)
    return run.wh.table(VALIDATION_RESULTS).select(
        F.col("partition").alias("batch_label"), "layer", "dataset", "check", "column_name",
        "row_count", "unexpected_count", "success")


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gated bronze landing of every batch; the bronze orders table.

    Later layers never change bronze, so the replayed warehouse's bronze
    table is the bronze-only landing's.
    """
    run, _ = replayed(spark, folder)
    return run.wh.table(ORDERS).select(*ORDER_COLUMNS, "partition")


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gated bronze and silver for every batch; the fact table.

    A failed gold gate publishes nothing and leaves silver as it was, so the
    replayed warehouse's facts are those of a bronze-and-silver run.
    """
    run, _ = replayed(spark, folder)
    return run.wh.table(FCT_ORDERS).select(*ORDER_COLUMNS, "customer_surrogate_id", "partition")


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gated run of all layers for every batch; the sales mart table."""
    run, _ = replayed(spark, folder)
    return _mart(run.wh)


def batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch and layer of a gated replay: reached, passed, rows published."""
    _, reports = replayed(spark, folder)
    rows = [(r.batch_label, r.layer, r.reached, r.passed, r.published_rows) for r in reports]
    return spark.createDataFrame(
        rows, "batch_label STRING, layer STRING, reached BOOLEAN, passed BOOLEAN, published_rows BIGINT")


def serving_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The serving view after a gated replay: the newest published mart batch."""
    run, _ = replayed(spark, folder)
    return spark.table(run.wh.create_serving_view())


def backfill_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the newest batch after a full replay; the (unchanged) mart table."""
    run = replayed_copy(spark, folder, "backfill")
    run.replay(run.labels[-1:])
    return _mart(run.wh)


def daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the newest batch against the warehouse that all earlier ones left.

    One row per table: its rows before and after, and the rows that changed.
    For the dimension these are new, closed and corrected versions, for the
    other tables the rows of the batch.
    """
    run = replayed_copy(spark, folder, "daily")
    newest = run.labels[-1] if run.labels else None
    upkeep.roll_back(run.wh, max(run.labels[:-1], default=""))
    tables = (CUSTOMER, ORDERS, DIM_CUSTOMER, FCT_ORDERS, SALES_MART)
    before = {spec.name: run.wh.table(spec).count() for spec in tables}
    # A merge writes the free slots, so this still reads the old rows.
    old_versions = _dimension(run.wh)
    run.replay(run.labels[-1:])
    rows = []
    for spec in tables:
        after = run.wh.table(spec)
        changed = (_dimension(run.wh).exceptAll(old_versions) if spec is DIM_CUSTOMER
                   else after.where(F.col("partition") == newest))
        rows.append((spec.name, before[spec.name], after.count(), changed.count()))
    return spark.createDataFrame(
        rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, changed_rows BIGINT")


def resume_replay(spark: SparkSession, folder: str, stop_at: tuple[str, str] | None = None) -> DataFrame:
    """Stop a replay partway, restart it from storage alone, and finish it.

    By default the stop comes in the middle batch of the schedule, when its new
    dimension rows are written but not yet current.  The restart forgets the
    catalog, reattaches the stored tables and skips finished batches.
    """
    run = _Run(spark, folder, "resume")
    point = stop_at or (run.labels[len(run.labels) // 2], "silver:dim_customer_written")

    def stop(label: str, step: str) -> None:
        if (label, step) == point:
            raise Interrupted(f"stopped at {label} {step}")

    try:
        run.replay(step_hook=stop)
    except Interrupted:
        pass
    run.wh.drop()
    run.wh = Warehouse(spark, run.wh.root, new_database_name("strata")).create()
    run.replay(resume=True)
    return _dimension(run.wh)


def rebuild_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch in bronze without gates, then rebuild silver from it; the facts."""
    run = _Run(spark, folder, "rebuild")
    feeds = {CUSTOMER: run.feeds.customers(spark), ORDERS: run.feeds.orders(spark)}
    run.wh.switch([publish.write_batches(run.wh, spec, publish.stamp(feed, F.col("batch_label")))
                   for spec, feed in feeds.items()])
    upkeep.rebuild_silver(run.wh)
    return run.wh.table(FCT_ORDERS).select(*ORDER_COLUMNS, "customer_surrogate_id", "partition")


def repair_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """After a gated replay, load the batches that failed without their bad rows; the mart."""
    run = replayed_copy(spark, folder, "repair")
    upkeep.repair_failed_batches(run.wh, run.feeds, run.checks)
    return _mart(run.wh)


def roll_back_batches(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """After a gated replay, take back all batches after ``label`` (by default the twelfth); the dimension."""
    run = replayed_copy(spark, folder, "roll-back")
    upkeep.roll_back(run.wh, label or run.labels[:12][-1])
    return _dimension(run.wh).drop("customer_surrogate_id")


def layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and create each layer alone after a gated replay; rows before and after per table."""
    wh = replayed(spark, folder)[0].wh
    wh.create_layer(SERVING)
    names = {layer: [wh.table_name(spec) for spec in specs] for layer, specs in LAYER_TABLES.items()}
    names[SERVING] = [wh.serving_view]
    rows = []
    for layer, own in names.items():
        before = [spark.table(name).count() for name in own]
        wh.drop_layer(layer)
        dropped = [not spark.catalog.tableExists(name) for name in own]
        others = all(spark.catalog.tableExists(name) for other in names if other != layer for name in names[other])
        wh.create_layer(layer)
        rows += [(layer, name.split("`")[-2], n, gone, others, spark.table(name).count())
                 for name, n, gone in zip(own, before, dropped)]
    return spark.createDataFrame(rows, "layer STRING, object_name STRING, rows_before BIGINT, dropped BOOLEAN, "
                                       "others_kept BOOLEAN, rows_after BIGINT")


def item_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per item from a batch job with layers of its own; the item mart."""
    run = _Run(spark, folder, "items", item_sales.item_layers,
               [*item_sales.TABLES, VALIDATION_RESULTS, RUN_LEDGER])
    run.replay()
    return run.wh.table(item_sales.ITEM_MART).select(
        "item_id", "num_orders", "delivered_orders", "first_batch", "partition")


# -- the two publishing modes on their own -----------------------------------

def replace_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each batch's orders into a batch-partitioned table, then republish.

    Every batch is published, republished with its distinct rows, and the newest is
    republished empty: a write replaces the partitions it names and no others.
    """
    pin_utc(spark)
    orders = Feeds.in_folder(folder).orders(spark)
    wh = Warehouse(spark, new_run_dir(spark, "partitions"), new_database_name("strata")).create([ORDERS])
    rows = orders.select(*ORDER_COLUMNS, F.col("batch_label").alias("partition"))
    for published in (rows, rows.distinct()):
        wh.switch([publish.write_batches(wh, ORDERS, published.withColumn("etl_inserted", F.current_timestamp()))])
    if labels := sorted(wh.slots()[ORDERS.name]):
        publish.replace_partition(wh, ORDERS, publish.stamp(rows.where("false"), labels[-1]), labels[-1])
    return wh.table(ORDERS).select(*ORDER_COLUMNS, "partition")


CUSTOMER_VERSIONS = TableSpec(
    "customer_versions", "silver",
    "id BIGINT, first_name STRING, last_name STRING, state_id STRING, "
    "datetime_created TIMESTAMP, datetime_updated TIMESTAMP, batch_label STRING",
    keys=("id", "datetime_updated"), mode=UPSERT, bucket_by="id")


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch's customer rows, in label order, into a table keyed by (id, update time)."""
    pin_utc(spark)
    feeds = Feeds.in_folder(folder)
    customers = feeds.customers(spark)
    labels = batch_labels(customers)
    wh = Warehouse(spark, new_run_dir(spark, "upsert"), new_database_name("strata")).create([CUSTOMER_VERSIONS])
    for label in labels:
        batch = customers.where(F.col("batch_label") == label).drop("landed_at")
        publish.upsert(wh, CUSTOMER_VERSIONS, publish.stamp(batch, label))
    return wh.table(CUSTOMER_VERSIONS).select(*CUSTOMER_COLUMNS, "batch_label")
