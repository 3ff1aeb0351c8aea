"""Quality suites evaluated for every scheduled batch, without gating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import facts
from strata.operators.dimension import DIMENSION_COLUMNS, scd2_dimension, version_history
from strata.operators.quality import Check, candidate_checks, checks_from_suites, evaluate
from strata.session import new_database_name, new_run_dir, pin_utc
from strata.sources import publish
from strata.sources.feeds import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, ORDER_COLUMNS, Feeds, batch_labels
from strata.sources.tables import VALIDATION_RESULTS, Warehouse


#: Dimension columns of a version that arrivals of later versions change.
_SUCCESSOR_COLUMNS = {"current", "datetime_updated", "valid_to"}


def _per_batch_datasets(spark: SparkSession, feeds: Feeds, needed: set[str]) -> dict[str, DataFrame]:
    """Each suite's dataset for every batch, tagged with ``batch_label``.

    customer and orders are the batch's landed rows; fct_orders and
    sales_mart are the batch's facts and mart rows (customers resolved as of
    the batch).
    """
    customers, orders = feeds.customers(spark), feeds.orders(spark)
    out: dict[str, DataFrame] = {"customer": customers, "orders": orders}
    if "fct_orders" in needed:
        out["fct_orders"] = facts.fact_orders(orders, customers)
    if "sales_mart" in needed:
        out["sales_mart"] = facts.sales_mart(orders, customers)
    return out


def _check_dimension(check: Check, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Results of one check on the dimension over all batches up to each label, in one pass.

    A value counts from the batch that sent it until the one that corrected it.
    Summing these changes up to a label gives the dimension's counts at that
    label, without building it for each.
    """
    history = version_history(customers)
    entry, following = F.col("sent")[F.col("_n")], F.get("sent", F.col("_n") + 1)
    rows = history.select("*", F.explode(F.sequence(F.lit(0), F.size("sent") - 1)).alias("_n"))
    value = entry[check.column_name] if check.column_name in CUSTOMER_ATTRIBUTES else F.col(check.column_name)
    changes = (rows.select(value.alias("_v"), F.explode(F.array(
                   F.struct(entry["label"].alias("label"), F.lit(1).alias("n")),
                   F.struct(following["label"].alias("label"), F.lit(-1).alias("n")))).alias("_c"))
               .where(F.col("_c.label").isNotNull())
               .groupBy("_v", F.col("_c.label").alias("batch_label")).agg(F.sum("_c.n").alias("_rows")))
    if check.expectation_type == "not_null":
        changes = changes.withColumn("_bad", F.when(F.col("_v").isNull(), F.col("_rows")).otherwise(0))
    else:
        by_label = Window.partitionBy("_v").orderBy("batch_label")
        held = F.sum("_rows").over(by_label)
        changes = (changes.withColumn("_held", F.when(F.col("_v").isNotNull() & (held > 1), held).otherwise(0))
                   .withColumn("_bad", F.col("_held") - F.lag("_held", 1, 0).over(by_label)))
    per_label = (changes.select("batch_label", "_rows", "_bad")
                 .unionByName(calendar.select("batch_label", F.lit(0).alias("_rows"), F.lit(0).alias("_bad")))
                 .groupBy("batch_label").agg(F.sum("_rows").alias("_rows"), F.sum("_bad").alias("_bad")))
    # One row per batch is left, so one task can add them up.
    upto = Window.orderBy("batch_label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_label.select(
        "batch_label", F.lit(check.dataset).alias("dataset"), F.lit(check.expectation_type).alias("check"),
        F.lit(check.column_name).alias("column_name"), F.sum("_rows").over(upto).alias("row_count"),
        F.sum("_bad").over(upto).alias("unexpected_count"),
        (F.sum("_bad").over(upto) == 0).alias("success"))


def _check_each_dimension(check: Check, customers: DataFrame, labels: list[str]) -> DataFrame:
    """The same for a column that depends on a version's successor: one dimension per label."""
    per_label = [scd2_dimension(customers.where(F.col("batch_label") <= label))
                 .withColumn("batch_label", F.lit(label)) for label in labels]
    return evaluate(check, reduce(DataFrame.unionByName, per_label), by=["batch_label"])


def _results_with_layer(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    feeds = Feeds.in_folder(folder)
    calendar = feeds.calendar(spark).select("batch_label")
    checks = checks_from_suites(feeds.suites(spark))
    datasets = _per_batch_datasets(spark, feeds, {c.dataset for c in checks})
    parts = []
    for check in checks:
        if check.dataset == "dim_customer":
            if check.column_name not in DIMENSION_COLUMNS:
                raise ValueError(f"check {check.name}: the dimension has no column {check.column_name!r}")
            if check.column_name in _SUCCESSOR_COLUMNS:
                found = _check_each_dimension(check, datasets["customer"], batch_labels(calendar))
            else:
                found = _check_dimension(check, datasets["customer"], calendar)
        elif check.dataset in datasets:
            found = evaluate(check, datasets[check.dataset], by=["batch_label"])
        else:
            raise ValueError(f"no dataset named {check.dataset!r} for suite {check.name}")
        grid = calendar.select("batch_label", F.lit(check.layer).alias("layer"),
                               F.lit(check.dataset).alias("dataset"),
                               F.lit(check.expectation_type).alias("check"),
                               F.lit(check.column_name).alias("column_name"))
        parts.append(grid.join(found, ["batch_label", "dataset", "check", "column_name"], "left"))
    joined = reduce(DataFrame.unionByName, parts)
    return joined.select(
        "batch_label", "layer", "dataset", "check", "column_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_count"),
        F.coalesce(F.col("success"), F.lit(True)).alias("success"))


def run_suites(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured check on every layer's dataset of every scheduled batch."""
    return _results_with_layer(spark, folder).drop("layer")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and layer: may the layer publish, and which checks failed.

    All results are stored first; the decisions are read from them.
    """
    wh = Warehouse(spark, new_run_dir(spark, "gate"), new_database_name("strata")).create([VALIDATION_RESULTS])
    results = publish.stamp(_results_with_layer(spark, folder), F.col("batch_label"))
    wh.switch([publish.write_batches(wh, VALIDATION_RESULTS, results.persist())])
    results.unpersist()
    name = F.concat_ws(".", "dataset", "check", "column_name")
    return wh.table(VALIDATION_RESULTS).groupBy(F.col("partition").alias("batch_label"), "layer").agg(
        F.bool_and("success").alias("passed"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), name))).alias("failed_checks"))


def suite_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Both checks on every bronze column over all batches, and whether a suite has them.

    A configured check that never fails, or a missing one that would hold, shows
    where the suites can change.
    """
    pin_utc(spark)
    feeds = Feeds.in_folder(folder)
    tried = (candidate_checks("customer", feeds.customers(spark), CUSTOMER_COLUMNS)
             .unionByName(candidate_checks("orders", feeds.orders(spark), ORDER_COLUMNS)))
    suites = feeds.suites(spark).select(
        F.col("suite").alias("dataset"), "column_name", F.col("expectation_type").alias("check"),
        F.lit(True).alias("configured")).distinct()
    return (tried.join(suites, ["dataset", "column_name", "check"], "left")
            .withColumn("configured", F.coalesce("configured", F.lit(False))))
