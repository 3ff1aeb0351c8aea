"""Synthetic feeds: sized from the landed feeds, valid, and independent of partitioning."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from strata.plans import synthetic_queries as sq
from strata.sources import synthetic
from strata.sources.feeds import Feeds

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_customers_match_feed_size_and_states(spark, root):
    folder = f"{root}/odd"
    feeds = Feeds.in_folder(folder)
    got = sq.gen_customers(spark, folder)
    n = feeds.customers(spark).where("id IS NOT NULL").select("id").distinct().count()
    assert got.count() == n
    assert sorted(r.id for r in got.select("id").collect()) == list(range(n))
    states = {r.s for r in feeds.customers(spark).select(F.upper(F.trim("state_id")).alias("s")).collect()}
    rows = got.collect()
    assert all(r.state_id in states and r.first_name and r.last_name for r in rows)
    assert got.where(" OR ".join(f"{c} IS NULL" for c in got.columns)).count() == 0


def test_orders_are_valid_and_even(spark, root):
    folder = f"{root}/sf0.001"
    got = sq.gen_orders(spark, folder).cache()
    m = Feeds.in_folder(folder).orders(spark).count()
    n = sq._customer_count(Feeds.in_folder(folder), spark)
    rows = got.collect()
    assert len(rows) == m and len({r.order_id for r in rows}) == m
    assert all(UUID.match(r.order_id) and UUID.match(r.item_id) for r in rows)
    assert {r.item_name for r in rows} <= {"chair", "car", "toy"}
    assert all(0 <= r.customer_id < n for r in rows)


def test_large_draw_is_even_across_customers(spark):
    got = synthetic.orders(spark, 200_000, 20, 7, datetime(2024, 1, 1))
    counts = [r["count"] for r in got.groupBy("customer_id").count().collect()]
    assert len(counts) == 20 and max(counts) / min(counts) < 1.1


def test_same_rows_whatever_the_partitioning(spark, root):
    folder = f"{root}/sf0.001"
    a = sorted(map(tuple, sq.gen_orders(spark, folder, seed=3).collect()))
    b = sorted(map(tuple, sq.gen_orders(spark, folder, seed=3).repartition(7).collect()))
    assert a == b
    states = spark.createDataFrame([("AA",), ("BB",)], "state_id string")
    made = synthetic.customers(spark, 50, states, 3, datetime(2024, 1, 1))
    c = sorted(map(tuple, made.collect()))
    d = sorted(map(tuple, made.repartition(5).collect()))
    assert c == d
