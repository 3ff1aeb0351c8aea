"""Declarative data-quality checks compiled to Spark aggregates.

A suite is a list of checks ``(dataset, expectation_type, column_name)``.
Two kinds exist:

* ``not_null`` - unexpected rows are those whose column is NULL;
* ``unique``   - unexpected rows are every row whose non-NULL value occurs
  more than once (``a, a, b, NULL, NULL`` gives 2).

Each check yields ``row_count``, ``unexpected_count`` and ``success``; an
empty dataset passes.  Checks run grouped by a batch column so one job
evaluates every batch at once; the results are small (one row per batch
and check) and only they reach the driver when a gate decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_TYPES = ("not_null", "unique")
RESULT_COLUMNS = ["dataset", "check", "column_name", "row_count", "unexpected_count", "success"]


@dataclass(frozen=True)
class Check:
    dataset: str
    layer: str
    expectation_type: str
    column_name: str

    @property
    def name(self) -> str:
        return f"{self.dataset}.{self.expectation_type}.{self.column_name}"


class InvalidData(Exception):
    """A quality gate failed; the message names every failed check.

    ``reports`` describes the batch's layers when a whole batch run raises it.
    """

    def __init__(self, layer: str, failed: list[str]):
        self.layer = layer
        self.failed = sorted(failed)
        self.reports: list = []
        super().__init__(f"{layer} layer did not pass: {', '.join(self.failed)}")


def checks_from_suites(suites: DataFrame) -> list[Check]:
    """Read the configured checks (a small control table) in a stable order."""
    rows = (suites.select("suite", "layer", "expectation_type", "column_name").distinct()
            .orderBy("layer", "suite", "expectation_type", "column_name").collect())
    checks = [Check(r.suite, r.layer, r.expectation_type, r.column_name) for r in rows]
    for c in checks:
        if c.expectation_type not in CHECK_TYPES:
            raise ValueError(f"unknown expectation type {c.expectation_type!r} in suite {c.dataset}")
    return checks


def _require_column(df: DataFrame, check: Check) -> None:
    if check.column_name not in df.columns:
        raise ValueError(f"check {check.name}: dataset {check.dataset} has no column {check.column_name!r}")


def evaluate(check: Check, df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Results of one check on one dataset, per group of ``by`` columns (or overall).

    With no ``by`` an empty dataset still yields one passing row.
    """
    _require_column(df, check)
    by = by or []
    col = F.col(check.column_name)
    if check.expectation_type == "not_null":
        agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"),
                                  F.count_if(col.isNull()).alias("unexpected_count"))
    else:
        per_value = (df.groupBy(*by, col.alias("_v"))
                     .agg(F.count(F.lit(1)).alias("_n")))
        agg = per_value.groupBy(*by).agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0))
            .alias("unexpected_count"))
    out = agg.select(
        *by, F.lit(check.dataset).alias("dataset"), F.lit(check.expectation_type).alias("check"),
        F.lit(check.column_name).alias("column_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("unexpected_count"), F.lit(0)).cast("long").alias("unexpected_count"))
    return out.withColumn("success", F.col("unexpected_count") == 0)


def run_checks(datasets: dict[str, DataFrame], checks: list[Check],
               by: list[str] | None = None) -> DataFrame:
    """Evaluate each check against the dataset of its suite's name, unioned."""
    parts = []
    for check in checks:
        if check.dataset not in datasets:
            raise ValueError(f"no dataset named {check.dataset!r} for suite {check.name}")
        parts.append(evaluate(check, datasets[check.dataset], by))
    if not parts:
        raise ValueError("no checks to run")
    return reduce(DataFrame.unionByName, parts)


def candidate_checks(dataset: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Both checks on every column, made on each batch by itself and summed over batches.

    Returns dataset, column_name, check, row_count, unexpected_count and
    failed_batches, the labels with unexpected rows.  Rows become (column, value)
    pairs counted before they are shuffled, so all checks take one scan, and a
    value that most rows share costs one row a task.  Columns of an empty dataset
    have zeros.
    """
    # Exact for numbers, strings and timestamps: unequal values have unequal strings.
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    values = (rows.select("batch_label", pairs.alias("pair")).groupBy("batch_label", "pair.column_name", "pair.value")
              .agg(F.count("*").alias("n")))
    missing, repeated = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("n") > 1)
    batches = values.groupBy("batch_label", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("not_null"),
        F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias("unique"))
    results = (batches.unpivot(["batch_label", "column_name", "row_count"], list(CHECK_TYPES), "check", "unexpected")
               .groupBy("column_name", "check")
               .agg(F.sum("row_count").alias("row_count"), F.sum("unexpected").alias("unexpected_count"),
                    F.sort_array(F.collect_list(F.when(F.col("unexpected") > 0, F.col("batch_label"))))
                    .alias("failed_batches")))
    tried = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name")).select(
        "column_name", F.explode(F.array(*map(F.lit, CHECK_TYPES))).alias("check"))
    zero = F.lit(0).cast("long")
    return tried.join(results, ["column_name", "check"], "left").select(
        F.lit(dataset).alias("dataset"), "column_name", "check", F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("unexpected_count", zero).alias("unexpected_count"),
        F.coalesce("failed_batches", F.array().cast("array<string>")).alias("failed_batches"))


def failed_checks(results: list) -> list[str]:
    """Names of failed checks among collected result rows."""
    return sorted(f"{r.dataset}.{r.check}.{r.column_name}" for r in results if not r.success)
