"""The gated warehouse over the first scheduled batches, against closed-form oracles."""

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.operators.quality import checks_from_suites
from strata.plans import reference_sql
from strata.plans import warehouse_queries as wq
from strata.plans.pipeline import Batch, BatchJob, replay
from strata.plans.sales import sales_layers
from strata.session import new_database_name, new_run_dir
from strata.sources.feeds import Feeds, batch_labels
from strata.sources.publish import session_conf
from strata.sources.tables import DIM_CUSTOMER, VALIDATION_RESULTS, Warehouse

from helpers import assert_same_rows

LAST_LABEL = "2024-04-01-02-00-00"  # includes an incident batch that fails bronze


@pytest.fixture(scope="session")
def small_folder(root, tmp_path_factory):
    out = tmp_path_factory.mktemp("first-batches")
    con = duckdb.connect()
    for name in ("customer_feed", "order_feed", "batch_calendar", "customer_removals"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{root}/sf0.001/{name}.parquet') "
                    f"WHERE batch_label <= '{LAST_LABEL}') TO '{out}/{name}.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM read_parquet('{root}/sf0.001/expectation_suites.parquet')) "
                f"TO '{out}/expectation_suites.parquet' (FORMAT parquet)")
    return str(out)


@pytest.fixture(scope="session")
def replayed(spark, small_folder):
    feeds = Feeds.in_folder(small_folder)
    wh = Warehouse(spark, new_run_dir(spark, "test-replay"), new_database_name("t")).create()
    job = BatchJob(wh, sales_layers(feeds), checks_from_suites(feeds.suites(spark)))
    return wh, replay(job, batch_labels(feeds.calendar(spark)))


def test_incident_batch_stops_at_bronze(replayed):
    _, reports = replayed
    by = {(r.batch_label, r.layer): r for r in reports}
    assert by[(LAST_LABEL, "bronze")].passed is False
    assert by[(LAST_LABEL, "bronze")].failed == ["customer.not_null.id", "orders.unique.order_id"]
    assert by[(LAST_LABEL, "silver")].reached is False
    assert by[("2024-01-01-02-00-00", "gold")].passed is True


def test_dimension_after_replay(replayed, small_folder):
    wh, _ = replayed
    assert_same_rows(wq._dimension(wh), reference_sql("replay_batches"), small_folder)


def test_validation_results_are_recorded_for_failed_gates(replayed):
    wh, _ = replayed
    rows = wh.table(VALIDATION_RESULTS).where(F.col("partition") == LAST_LABEL).collect()
    assert {(r.layer, r.dataset, r.success) for r in rows} == {
        ("bronze", "customer", False), ("bronze", "orders", False)}
    layers = {r.layer for r in wh.table(VALIDATION_RESULTS).collect()}
    assert layers == {"bronze", "silver", "gold"}


def test_validation_history_matches_gated_semantics(replayed, small_folder):
    wh, _ = replayed
    history = wh.table(VALIDATION_RESULTS).select(
        F.col("partition").alias("batch_label"), "layer", "dataset", "check", "column_name",
        "row_count", "unexpected_count", "success")
    assert_same_rows(history, reference_sql("validation_history"), small_folder)


def test_every_current_row_unique_per_id(replayed):
    wh, _ = replayed
    dim = wh.table(DIM_CUSTOMER)
    assert dim.where("current").groupBy("id").count().where("count > 1").count() == 0


def test_layers_are_dropped_and_created_alone(spark, small_folder):
    rows = wq.layer_tables(spark, small_folder).collect()
    assert [(r.layer, r.object_name) for r in rows] == [
        ("bronze", "customer"), ("bronze", "orders"), ("silver", "dim_customer"), ("silver", "fct_orders"),
        ("gold", "sales_mart"), ("serving", "sales_mart")]
    assert all(r.dropped and r.others_kept and r.rows_before == r.rows_after > 0 for r in rows)


def test_kept_rows_have_no_more_partitions_than_their_size_needs(spark):
    with session_conf(spark, "spark.sql.shuffle.partitions", "50"):
        batch = Batch("2024-01-01-02-00-00", Warehouse(spark, "unused", "unused"))
        rows = batch.keep(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
        assert rows.count() == 7 and rows.rdd.getNumPartitions() < 10
        batch.release()
