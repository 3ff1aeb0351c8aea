"""The balanced successor lookup equals a plain per-key lead, hot keys included."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.sequence import with_successor


def _plain(df):
    return df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))


def _rows(df):
    def key(r):
        return tuple((v is None, v) for v in r)
    return sorted(((r.k, r.t, r.nxt) for r in df.select("k", "t", "nxt").collect()), key=key)


def test_outlying_and_bunched_times_match_plain_lead(spark):
    base = datetime(2024, 1, 1)
    # key 1 is hot: 300 rows on two days and one row in the year 1
    rows = [(1, base + timedelta(seconds=s)) for s in list(range(150)) + list(range(100_000, 100_150))]
    rows += [(1, datetime(1, 1, 2))]
    rows += [(k, base + timedelta(minutes=m)) for k in (2, 3, 4) for m in range(5)]
    rows += [(None, base), (None, base + timedelta(days=1))]
    df = spark.createDataFrame(rows, "k long, t timestamp")
    got = with_successor(df, "k", "t", "nxt")
    assert _rows(got) == _rows(_plain(df))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-400_000, 400_000)), min_size=0, max_size=120, unique=True))
def test_matches_plain_lead_on_random_input(spark, pairs):
    df = spark.createDataFrame(pairs, "k long, t long")
    got = with_successor(df, "k", "t", "nxt")
    assert _rows(got) == _rows(_plain(df))
