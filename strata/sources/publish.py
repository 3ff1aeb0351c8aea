"""Publishing datasets: audit stamps, partition replacement, keyed upsert.

The ``write_*`` functions only write; :meth:`Warehouse.switch` then shows one or more
tables' changes at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from strata.sources.tables import UPSERT, Change, TableSpec, Warehouse, quote


class DuplicateKeys(ValueError):
    """Two different source rows share one non-NULL key in a single merge."""


def stamp(df: DataFrame, label: str | Column, load_time: datetime | None = None) -> DataFrame:
    """Add the load time ``etl_inserted`` and the batch label ``partition``."""
    when = F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()
    return df.withColumns({"etl_inserted": when, "partition": F.lit(label)})


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Give a session setting a value for a while."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def dynamic_overwrite(spark: SparkSession):
    """Let writes replace only the partitions they have rows for; holds for all threads of the session."""
    return session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few rows known to the driver, in one partition and without a Python worker."""
    schema = StructType.fromDDL(columns)
    data = [pa.array(values, to_arrow_type(field.dataType)) for field, values in zip(schema, zip(*rows))]
    return spark.createDataFrame(pa.Table.from_arrays(data, schema.fieldNames())).coalesce(1)


def _write(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Write rows, with their part, into the slots of those parts that are free."""
    first = [part for part, slot in wh.slots().get(spec.name, {}).items() if slot == "a"]
    slot = F.when(F.col(spec.part).cast("string").isin(first), "b").otherwise("a")
    table = wh.files_name(spec)
    columns = wh.spark.table(table).columns
    with dynamic_overwrite(wh.spark):
        rows.withColumn("slot", slot).select(*columns).write.insertInto(table, overwrite=True)
    wh.spark.catalog.refreshTable(table)


def _changed(wh: Warehouse, spec: TableSpec, parts: list[str], whole: bool = False) -> Change:
    held = wh.slots().get(spec.name, {})
    return Change(spec, {part: "b" if held.get(part) == "a" else "a" for part in parts}, whole)


def write_batch(wh: Warehouse, spec: TableSpec, rows: DataFrame, label: str, count: int | None = None) -> Change:
    """Write a batch's rows beside the current ones; ``count`` may tell that there are none."""
    empty, change = Change(spec, {label: ""}), _changed(wh, spec, [label])
    if count == 0:
        return empty
    # Writing no rows leaves what an unfinished run put into the free slot.
    before = set() if count else set(wh.after(change).inputFiles())
    _write(wh, spec, rows.withColumn("partition", F.lit(label)))
    return change if count or set(wh.after(change).inputFiles()) - before else empty


def write_batches(wh: Warehouse, spec: TableSpec, rows: DataFrame, whole: bool = False) -> Change:
    """The same for every batch named in the column ``partition``; with ``whole`` others become empty."""
    labels = [r[0] for r in rows.select("partition").distinct().collect()]
    _write(wh, spec, rows)
    return _changed(wh, spec, labels, whole)


def merged(wh: Warehouse, spec: TableSpec, rows: DataFrame, buckets: list[int] | None = None) -> DataFrame:
    """The table, or some buckets of it, after ``rows`` replace stored rows with equal keys."""
    stored = wh.table(spec) if buckets is None else wh.in_buckets(spec, buckets)
    keys = list(spec.keys)
    return stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*spec.column_names))


def merge_size(spec: TableSpec, rows: DataFrame) -> tuple[list[int], int]:
    """The buckets that rows to merge fall in, and how many rows there are.

    With a boolean column ``changed`` only the rows that have it count.  Two different rows with
    one key raise :class:`DuplicateKeys`.
    """
    counted = F.count_if("changed") if "changed" in rows.columns else F.count(F.lit(1))
    no_null = F.expr(" AND ".join(f"{quote(k)} IS NOT NULL" for k in spec.keys))
    per_row = rows.groupBy(*spec.column_names).agg(counted.alias("_counted"))
    per_key = per_row.groupBy(*spec.keys, spec.bucket().alias("_bucket")).agg(
        F.count("*").alias("_n"), F.sum("_counted").alias("_counted"))
    clash = F.when(no_null & (F.col("_n") > 1), F.struct(*spec.keys))
    buckets, example, n = per_key.agg(F.sort_array(F.collect_set("_bucket")), F.max(clash), F.sum("_counted")).first()
    if example:
        raise DuplicateKeys(f"two different rows have the key {example.asDict()}")
    return buckets, n or 0


def write_merge(wh: Warehouse, spec: TableSpec, rows: DataFrame, buckets: list[int] | None = None) -> Change:
    """Write the buckets that ``rows`` fall in, as they are after merging them by key.

    A row replaces the stored row with the same key; other rows are added and nothing
    is deleted.  NULL never equals NULL.  Exact copies among the rows count once; two
    different rows with one key raise :class:`DuplicateKeys`.  ``buckets`` are those
    that :func:`merge_size` found, if it was called before.
    """
    if spec.mode != UPSERT:
        raise ValueError(f"{spec.name} is not merged by key")
    if buckets is None:
        buckets, _ = merge_size(spec, rows)
    if buckets:
        rows = rows.select(*spec.column_names).distinct()
        after = merged(wh, spec, rows, buckets).withColumn("bucket", spec.bucket())
        # A number of its own keeps Spark from writing all buckets, being small, in one task.
        _write(wh, spec, after.repartition(len(buckets), "bucket"))
    return _changed(wh, spec, [str(b) for b in buckets])


def write_table(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> Change:
    """Write all rows of a table merged by key anew."""
    rows = rows.withColumn("bucket", spec.bucket())
    buckets = [str(r[0]) for r in rows.select("bucket").distinct().collect()]
    _write(wh, spec, rows.repartition("bucket"))
    return _changed(wh, spec, buckets, whole=True)


def replace_partition(wh: Warehouse, spec: TableSpec, rows: DataFrame, label: str, count: int | None = None) -> None:
    """Replace one batch's rows; other batches stay untouched."""
    wh.switch([write_batch(wh, spec, rows, label, count)])


def upsert(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Merge rows into the table by key, as :func:`write_merge` says."""
    wh.switch([write_merge(wh, spec, rows)])


def copy_tables(source: Warehouse, target: Warehouse, specs: Iterable[TableSpec]) -> None:
    """Copy the current rows of tables, load times included, to another warehouse."""
    held, changes = source.slots(), []
    for spec in specs:
        write = write_table if spec.mode == UPSERT else write_batches
        change = write(target, spec, source.table(spec))
        changes.append(Change(spec, {**dict.fromkeys(held.get(spec.name, {}), ""), **change.slots}, whole=True))
    target.switch(changes)
