"""Single batches against a standing warehouse. All customers and orders are made up for the tests."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.daily import run_batch
from strata.operators.quality import InvalidData, checks_from_suites
from strata.plans.pipeline import BatchJob, Interrupted, Layer, replay
from strata.plans.sales import sales_layers
from strata.plans.warehouse_queries import daily_batch
from strata.session import new_database_name
from strata.sources import publish
from strata.sources.feeds import Feeds
from strata.sources.tables import (DIM_CUSTOMER, FCT_ORDERS, ORDERS,
                                    UPSERT, VALIDATION_RESULTS, TableSpec, Warehouse)

FIRST, SECOND = "2024-01-01-02-00-00", "2024-01-02-02-00-00"


def write_feeds(folder, customers, orders):
    """Feeds of (batch, id, state, day updated) and (batch, order id, customer id)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tables = {
        "customer_feed": "SELECT id::BIGINT AS id, 'Ann' AS first_name, 'Lee' AS last_name, state AS state_id, "
                         "TIMESTAMPTZ '2023-01-01' AS datetime_created, day::TIMESTAMPTZ AS datetime_updated, "
                         "label AS batch_label, now() AS landed_at "
                         f"FROM (VALUES {', '.join(customers)}) AS t(label, id, state, day)",
        "order_feed": "SELECT order_id, customer::BIGINT AS customer_id, 'i1' AS item_id, 'Lamp' AS item_name, "
                      "TIMESTAMPTZ '2024-01-05' AS delivered_on, TIMESTAMPTZ '2024-01-01' AS datetime_order_placed, "
                      f"label AS batch_label, now() AS landed_at FROM (VALUES {', '.join(orders)}) "
                      "AS t(label, order_id, customer)",
        "batch_calendar": f"SELECT label AS batch_label, now() AS cutoff_at FROM (VALUES ('{FIRST}'), ('{SECOND}')) "
                          "AS t(label)",
        "expectation_suites": "SELECT *, '' AS notes FROM (VALUES ('customer', 'bronze', 'not_null', 'id'), "
                              "('orders', 'bronze', 'unique', 'order_id'), "
                              "('sales_mart', 'gold', 'not_null', 'state_id')) "
                              "AS t(suite, layer, expectation_type, column_name)",
    }
    for name, sql in tables.items():
        con.execute(f"COPY ({sql}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return str(folder)


def test_report_of_the_newest_batch(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        [f"('{FIRST}', 1, 'CA', '2023-05-01')", f"('{SECOND}', 1, 'NY', '2023-06-01')",
         f"('{SECOND}', 2, 'TX', '2023-06-02')"],
        [f"('{FIRST}', 'o1', 1)", f"('{SECOND}', 'o2', 1)", f"('{SECOND}', 'o3', 2)"])
    found = {tuple(r) for r in daily_batch(spark, folder).collect()}
    # The dimension gains two versions and closes one.
    assert found == {("customer", 1, 3, 2), ("orders", 1, 3, 2), ("dim_customer", 1, 3, 3),
                     ("fct_orders", 1, 3, 2), ("sales_mart", 1, 3, 2)}


def test_failed_gates_raise_and_a_rerun_replaces_all_results(spark, tmp_path):
    root, database = str(tmp_path / "warehouse"), new_database_name("daily")
    for name in ("unknown-customer", "no-id"):
        (tmp_path / name).mkdir()
    feeds = write_feeds(tmp_path / "unknown-customer", [f"('{FIRST}', 1, 'CA', '2023-05-01')"],
                        [f"('{FIRST}', 'o1', 7)"])
    with pytest.raises(InvalidData, match="sales_mart.not_null.state_id"):
        run_batch(spark, feeds, root, FIRST, database)
    results = Warehouse(spark, root, database).table(VALIDATION_RESULTS)
    assert {r.layer for r in results.collect()} == {"bronze", "gold"}

    feeds = write_feeds(tmp_path / "no-id", [f"('{FIRST}', NULL, 'CA', '2023-05-01')"],
                        [f"('{FIRST}', 'o1', 1)", f"('{FIRST}', 'o1', 1)"])
    with pytest.raises(InvalidData, match="customer.not_null.id, orders.unique.order_id") as failure:
        run_batch(spark, feeds, root, FIRST, database)
    assert [r.reached for r in failure.value.reports] == [True, False, False]
    results = Warehouse(spark, root, database).table(VALIDATION_RESULTS)
    assert {(r.layer, r.success) for r in results.where(F.col("partition") == FIRST).collect()} == {("bronze", False)}


def test_a_batch_stores_the_results_of_all_layers_in_one_write(spark, tmp_path, monkeypatch):
    feeds = write_feeds(tmp_path, [f"('{FIRST}', 1, 'CA', '2023-05-01')"], [f"('{FIRST}', 'o1', 1)"])
    database, written, write = new_database_name("once"), [], publish._write

    def noted(warehouse, spec, rows):
        written.append(spec.name)
        write(warehouse, spec, rows)
    monkeypatch.setattr(publish, "_write", noted)
    run_batch(spark, feeds, str(tmp_path / "warehouse"), FIRST, database)
    assert written.count("validation_results") == 1
    results = Warehouse(spark, str(tmp_path / "warehouse"), database).table(VALIDATION_RESULTS)
    assert {r.layer for r in results.collect()} == {"bronze", "gold"}


def stored_files(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


def test_daily_runs_neither_pile_up_files_nor_rows(spark, tmp_path):
    """Each run has a catalog of its own, like a new session; all send the same customer."""
    labels = [f"2024-01-{day:02}-02-00-00" for day in range(1, 6)]
    feeds = write_feeds(tmp_path, [f"('{label}', 1, 'CA', '2023-05-01')" for label in labels],
                        [f"('{label}', 'o{n}', 1)" for n, label in enumerate(labels)])
    root = tmp_path / "warehouse"
    for label in labels:
        database = new_database_name("daily")
        run_batch(spark, feeds, str(root), label, database)
    warehouse = Warehouse(spark, str(root), database)
    rows = warehouse.table(DIM_CUSTOMER).drop("etl_inserted").collect()
    assert [(r.id, r.state_id, r.sent_in) for r in rows] == [(1, "CA", labels[-1])]
    assert len(stored_files(root / "dim_customer")) == 2  # the current slot and the one before it


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), new_database_name("buckets")).create([ITEMS])
    publish.upsert(warehouse, ITEMS, publish.stamp(spark.range(1000).selectExpr("id", "'old' AS name"), FIRST))
    before, reader = stored_files(tmp_path), warehouse.table(ITEMS)
    change = publish.write_merge(warehouse, ITEMS, publish.stamp(
        spark.createDataFrame([(7, "new"), (7, "new"), (None, "no id")], "id BIGINT, name STRING"), SECOND))
    new = stored_files(tmp_path).items() - before.items()
    assert len(new) == len(change.slots) <= 2 < ITEMS.buckets
    assert warehouse.table(ITEMS).where("name <> 'old'").isEmpty()  # written, not yet shown
    warehouse.switch([change])
    assert warehouse.table(ITEMS).where("name = 'new'").count() == 1 and warehouse.table(ITEMS).count() == 1001
    assert reader.where("name = 'old'").count() == 1000  # a query that began earlier
    with pytest.raises(publish.DuplicateKeys):
        publish.upsert(warehouse, ITEMS, publish.stamp(
            spark.createDataFrame([(7, "a"), (7, "b")], "id BIGINT, name STRING"), SECOND))


ITEMS = TableSpec("items", "silver", "id BIGINT, name STRING", keys=("id",), mode=UPSERT, bucket_by="id")


def test_a_stop_at_any_step_keeps_the_old_rows(spark, tmp_path):
    """The batch runs again, is stopped at each step in turn, and is then read by a new session."""
    feeds = write_feeds(tmp_path, [f"('{FIRST}', 1, 'CA', '2023-05-01')", f"('{SECOND}', 1, 'NY', '2023-06-01')"],
                        [f"('{FIRST}', 'o1', 1)", f"('{SECOND}', 'o2', 1)"])
    inputs, root = Feeds.in_folder(feeds), str(tmp_path / "warehouse")
    run_batch(spark, feeds, root, FIRST, new_database_name("stop"))
    steps, stopped = [], 0
    while True:
        warehouse = Warehouse(spark, root, new_database_name("stop")).create()
        silver_done = "silver:published" in steps
        states = [r.state_id for r in warehouse.table(DIM_CUSTOMER).where("current").collect()]
        assert states == ["NY" if silver_done else "CA"]
        assert warehouse.table(FCT_ORDERS).count() == 1 + silver_done

        def stop(label, step):
            if step not in steps:
                steps.append(step)
                raise Interrupted(step)
        try:
            BatchJob(warehouse, sales_layers(inputs), checks_from_suites(inputs.suites(spark)), stop).run(SECOND)
            break
        except Interrupted:
            stopped += 1
    assert stopped == len(steps) == 9


def test_a_small_batch_starts_few_spark_jobs(spark, tmp_path):
    """Each job costs time however few its rows are."""
    feeds = write_feeds(tmp_path, [f"('{FIRST}', 1, 'CA', '2023-05-01')", f"('{SECOND}', 1, 'NY', '2023-06-01')"],
                        [f"('{FIRST}', 'o1', 1)", f"('{SECOND}', 'o2', 1)"])
    database = new_database_name("jobs")
    run_batch(spark, feeds, str(tmp_path / "warehouse"), FIRST, database)
    spark.sparkContext.setJobGroup(database, "the second batch")
    try:
        run_batch(spark, feeds, str(tmp_path / "warehouse"), SECOND, database)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(database)) <= 45


def test_a_batch_without_rows_replaces_an_unused_slot(spark, tmp_path):
    """Rows that lie in the free slot must not show when the batch is published empty."""
    warehouse = Warehouse(spark, str(tmp_path), new_database_name("empty")).create([ORDERS])
    rows = warehouse.table(ORDERS).drop("partition", "etl_inserted")
    one = publish.small_table(spark, [("o1", 1, "i1", "Lamp", None, None)], ORDERS.columns)
    publish.write_batch(warehouse, ORDERS, publish.stamp(one, FIRST), FIRST)  # never made current
    publish.replace_partition(warehouse, ORDERS, publish.stamp(rows, FIRST), FIRST)
    assert warehouse.table(ORDERS).isEmpty() and warehouse.slots()[ORDERS.name] == {FIRST: ""}


def test_missing_datasets_are_named(spark, tmp_path):
    layer = Layer("silver", (ITEMS,), lambda batch, inputs: {}, inputs=("orders",))
    warehouse = Warehouse(spark, str(tmp_path), new_database_name("missing")).create([ITEMS, VALIDATION_RESULTS])
    with pytest.raises(ValueError, match="lack .'orders'"):
        BatchJob(warehouse, [layer], []).run(FIRST)
