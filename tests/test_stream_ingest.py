"""Order files streamed into the warehouse. The orders are made up for the tests."""

from pyspark.sql import functions as F

from strata.session import new_database_name
from strata.sources.tables import ORDERS, Warehouse
from strata.streaming.ingest import ingest_orders


def land(spark, folder, label, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "order_id STRING").select(
        "order_id", F.lit(1).cast("long").alias("customer_id"), F.lit("i").alias("item_id"), F.lit("Lamp").alias("item_name"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("delivered_on", "datetime_order_placed")],
        F.lit(label).alias("batch_label"), F.current_timestamp().alias("landed_at"))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_a_micro_batch_that_runs_again_adds_no_row(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, root, new_database_name("stream")).create([ORDERS])
    land(spark, folder, "b1", ["o1", "o1", "o2"])
    ingest_orders(warehouse, folder, str(tmp_path / "progress"))
    land(spark, folder, "b1", ["o3"])
    land(spark, folder, "b2", ["o4"])
    ingest_orders(warehouse, folder, str(tmp_path / "progress"))
    expected = [("o1", "b1"), ("o1", "b1"), ("o2", "b1"), ("o3", "b1"), ("o4", "b2")]

    def stored():
        return sorted((r.order_id, r.partition) for r in warehouse.table(ORDERS).collect())
    assert stored() == expected
    # As after a stop between the warehouse's change and the stream's own note of it.
    commits = sorted((tmp_path / "progress" / "commits").glob("[0-9]*"))
    for note in (commits[-1], commits[-1].with_name(f".{commits[-1].name}.crc")):
        note.unlink(missing_ok=True)
    ingest_orders(warehouse, folder, str(tmp_path / "progress"))
    assert stored() == expected
