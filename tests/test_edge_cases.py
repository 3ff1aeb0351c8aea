"""Hand-built edge cases for checks, publishing and the dimension fold."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators.dimension import (DIMENSION_COLUMNS, ConflictingVersions, check_source_versions,
                                         fold, rebuilt_dimension, scd2_dimension)
from strata.operators.quality import Check, InvalidData, evaluate
from strata.session import new_database_name, new_run_dir
from strata.sources import publish
from strata.sources.tables import ORDERS, UPSERT, TableSpec, Warehouse

FEED = ("id BIGINT, first_name STRING, last_name STRING, state_id STRING, datetime_created TIMESTAMP, "
        "datetime_updated TIMESTAMP, batch_label STRING, landed_at TIMESTAMP")
T = datetime(2024, 1, 1)


def _row(result):
    return (result.row_count, result.unexpected_count, result.success)


def test_unique_counts_every_repeated_row_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v STRING")
    assert _row(evaluate(Check("d", "x", "unique", "v"), df).first()) == (5, 2, False)
    assert _row(evaluate(Check("d", "x", "not_null", "v"), df).first()) == (5, 2, False)


def test_empty_dataset_passes(spark):
    df = spark.createDataFrame([], "v STRING")
    for kind in ("unique", "not_null"):
        assert _row(evaluate(Check("d", "x", kind, "v"), df).first()) == (0, 0, True)


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError):
        evaluate(Check("d", "x", "not_null", "nope"), spark.createDataFrame([], "v STRING"))


def test_gate_error_names_every_failed_check():
    err = InvalidData("bronze", ["orders.unique.order_id", "customer.not_null.id"])
    assert "customer.not_null.id, orders.unique.order_id" in str(err)


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, new_run_dir(spark, "edge"), new_database_name("edge"))


def _orders(spark, ids, label):
    rows = [(i, 1, "item", "chair", T, T) for i in ids]
    df = spark.createDataFrame(rows, "order_id STRING, customer_id BIGINT, item_id STRING, item_name STRING, "
                                     "delivered_on TIMESTAMP, datetime_order_placed TIMESTAMP")
    return publish.stamp(df, label)


def test_partition_shrinks_then_empties_others_untouched(spark, warehouse):
    wh = warehouse.create([ORDERS])
    publish.replace_partition(wh, ORDERS, _orders(spark, ["a", "b", "c"], "L1"), "L1")
    publish.replace_partition(wh, ORDERS, _orders(spark, ["x"], "L2"), "L2")
    publish.replace_partition(wh, ORDERS, _orders(spark, ["a"], "L1"), "L1")
    assert sorted((r.order_id, r.partition) for r in wh.table(ORDERS).collect()) == [("a", "L1"), ("x", "L2")]
    publish.replace_partition(wh, ORDERS, _orders(spark, [], "L1"), "L1")
    assert sorted((r.order_id, r.partition) for r in wh.table(ORDERS).collect()) == [("x", "L2")]


def test_failed_write_leaves_rows_readable(spark, warehouse):
    wh = warehouse.create([ORDERS])
    publish.replace_partition(wh, ORDERS, _orders(spark, ["a", "b"], "L1"), "L1")
    bad = _orders(spark, ["c"], "L1").withColumn(
        "order_id", F.when(F.col("order_id") == "c", F.raise_error(F.lit("disk gone"))).otherwise("order_id"))
    with pytest.raises(Exception):
        publish.replace_partition(wh, ORDERS, bad, "L1", 1)
    assert sorted(r.order_id for r in wh.table(ORDERS).collect()) == ["a", "b"]


KEYED = TableSpec("keyed", "silver", "k1 STRING, k2 BIGINT, v STRING", keys=("k1", "k2"),
                  mode=UPSERT, bucket_by="k1")


def test_upsert_composite_key_duplicates_and_nulls(spark, warehouse):
    wh = warehouse.create([KEYED])

    def src(rows):
        return publish.stamp(spark.createDataFrame(rows, "k1 STRING, k2 BIGINT, v STRING"), "L")

    publish.upsert(wh, KEYED, src([("a", 1, "old"), ("a", 2, "keep"), (None, 1, "n1")]))
    publish.upsert(wh, KEYED, src([("a", 1, "new"), ("b", 1, "ins"), (None, 1, "n1"), ("a", 1, "new")]))
    got = sorted((r.k1 or "", r.k2, r.v) for r in wh.table(KEYED).collect())
    assert got == [("", 1, "n1"), ("", 1, "n1"), ("a", 1, "new"), ("a", 2, "keep"), ("b", 1, "ins")]
    before = sorted(map(repr, wh.table(KEYED).drop("etl_inserted").collect()))
    with pytest.raises(publish.DuplicateKeys):
        publish.upsert(wh, KEYED, src([("c", 1, "x"), ("c", 1, "y")]))
    assert sorted(map(repr, wh.table(KEYED).drop("etl_inserted").collect())) == before


def test_dropping_one_layer_keeps_the_rest(spark, warehouse):
    wh = warehouse.create()
    wh.drop_layer("gold")
    tables = {t.name for t in spark.catalog.listTables(wh.database)}
    assert "sales_mart" not in tables and {"customer", "orders", "dim_customer"} <= tables


def test_conflicting_versions_in_one_batch_raise(spark):
    rows = spark.createDataFrame([(1, "a", "b", "XX", T, T, "L1", T), (1, "a", "b", "YY", T, T, "L1", T)], FEED)
    with pytest.raises(ConflictingVersions):
        check_source_versions(rows)


def test_fold_matches_full_build_with_late_and_same_time_rows(spark):
    t1, t2, t3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
    b1 = [(1, "a", "x", "S1", T, t2, "L1", T), (2, "b", "y", "S2", T, t1, "L1", T)]
    # id 1: late older version; id 2: same time corrected, then three versions in one batch
    b2 = [(1, "a", "x", "S9", T, t1, "L2", T), (2, "b", "y", "S3", T, t1, "L2", T),
          (2, "b", "y", "S4", T, t2, "L2", T), (2, "b", "y", "S5", T, t3, "L2", T),
          (None, "n", "n", "S0", T, t1, "L2", T), (3, "c", "z", "S6", T, None, "L2", T)]
    feed1 = spark.createDataFrame(b1, FEED)
    feed = spark.createDataFrame(b1 + b2, FEED)
    stored = rebuilt_dimension(feed1)
    changes = fold(stored, spark.createDataFrame(b2, FEED))
    kept = stored.join(changes, "customer_surrogate_id", "left_anti")
    folded = kept.select(*DIMENSION_COLUMNS).unionByName(changes.select(*DIMENSION_COLUMNS))
    expected = scd2_dimension(feed)
    assert folded.exceptAll(expected).count() == 0 and expected.exceptAll(folded).count() == 0
    current = {(r.id, r.state_id) for r in expected.where("current").collect()}
    assert current == {(1, "S1"), (2, "S5")}
