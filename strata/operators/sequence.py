"""Successor lookup within a key that stays balanced when one key is hot.

``lead(order) OVER (PARTITION BY key ORDER BY order)`` sends every row of a
key to one task.  Here each key is chained within fixed periods (UTC days,
or equal ranges of numbers), and the last row of a period takes the first
value of the key's next period.  The periods do not depend on the data, so
outlying values change nothing and no counting job runs first; the window
over a key's periods holds one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

#: Width of a period of numeric values.
NUMBERS_PER_PERIOD = 100_000


def _period(df: DataFrame, order: str) -> Column:
    if isinstance(df.schema[order].dataType, (TimestampType, TimestampNTZType, DateType)):
        return F.to_date(order)
    return F.floor(F.col(order) / NUMBERS_PER_PERIOD)


def with_successor(df: DataFrame, key: str, order: str, out: str) -> DataFrame:
    """Add ``out`` = the next ``order`` value of the same ``key`` (NULL for the last).

    ``(key, order)`` should be unique; rows tied on ``order`` are chained in
    arbitrary order.
    """
    dealt = df.withColumn("_period", _period(df, order))
    local = dealt.withColumn(out, F.lead(order).over(Window.partitionBy(key, "_period").orderBy(order)))
    heads = dealt.groupBy(key, "_period").agg(F.min(order).alias("_head"))
    following = heads.select(
        F.col(key).alias("_key"), F.col("_period").alias("_own"),
        F.lead("_head").over(Window.partitionBy(key).orderBy("_period")).alias("_next_head"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_period").eqNullSafe(F.col("_own"))
    return (local.join(following, same, "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_next_head")))
            .drop("_period", "_key", "_own", "_next_head"))
