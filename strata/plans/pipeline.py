"""The batch job: builds, checks and publishes layers of tables for one batch label.

A job consists of :class:`Layer` objects, which its user supplies.  For each in turn
the job

* makes sure that the datasets the layer needs exist,
* builds the layer's datasets, one for each of its tables, and writes them where no
  reader looks,
* runs the checks configured for them on what was written,
* and, if all passed, publishes all tables of the layer at once.

The results of all checks are stored when the batch ends, whether or not it passed.

A failed check raises :class:`~strata.operators.quality.InvalidData` naming every
failed one; the layer and the batch's later layers publish nothing.  Batches may run
again.  :func:`replay` runs a schedule in label order, continues after a failed
batch, and on restart skips batches that the run ledger marks as finished.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import Check, InvalidData, failed_checks, run_checks
from strata.sources import publish
from strata.sources.tables import RUN_LEDGER, UPSERT, VALIDATION_RESULTS, Change, TableSpec, Warehouse

log = logging.getLogger(__name__)

#: Rows of a batch that one task handles quickly.
SMALL_BATCH = 200_000
StepHook = Callable[[str, str], None]
# Shared, since each Python thread that calls Spark has one of its own in the driver's JVM.
_THREADS = ThreadPoolExecutor(2)


class Interrupted(RuntimeError):
    """Raised by a step hook to stop a run at a chosen point."""


def fewer_kept_partitions(spark: SparkSession):
    """Without this setting every step would read as many persisted partitions as a shuffle can have."""
    return publish.session_conf(spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


@dataclass(frozen=True)
class Written:
    """Rows of a table that are written but not yet current, and how many of them to report."""

    change: Change
    rows: DataFrame
    count: int


@dataclass
class Batch:
    """What a layer may use while it builds: the label, the session and the stored tables."""

    label: str
    wh: Warehouse
    load_time: datetime | None = None
    written: dict[str, Written] = field(default_factory=dict)
    _kept: list[DataFrame] = field(default_factory=list)

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def keep(self, rows: DataFrame) -> DataFrame:
        """Persist rows that several steps read, until the batch ends."""
        with fewer_kept_partitions(self.spark):
            kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def stored(self, spec: TableSpec) -> DataFrame:
        return self.wh.table(spec)

    def stored_near(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """The stored buckets that ``rows`` (with the table's bucket column) would be merged into.

        A small table comes whole and in one partition.
        """
        if self.wh.is_small(spec):
            return self.keep(self.wh.table(spec).coalesce(1))
        found = rows.select(spec.bucket().alias("bucket")).distinct().collect()
        return self.wh.in_buckets(spec, [r.bucket for r in found])

    def write(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Write a layer's rows beside the current ones; returns what later steps get of the table.

        That is the whole table, as it will be, if it is merged by key, else the batch's rows.
        Few rows come in one partition, so that joining and grouping them needs no shuffle.
        Others see the rows once the layer has passed its checks.
        """
        stamped = publish.stamp(rows, self.label, self.load_time)
        if spec.mode == UPSERT:
            kept = self.keep(stamped)
            buckets, n = publish.merge_size(spec, kept)
            change = publish.write_merge(self.wh, spec, kept, buckets)
            after, small = self.wh.after(change), self.wh.is_small(spec)
        else:
            change = publish.write_batch(self.wh, spec, stamped, self.label)
            after = self.wh.after(change).drop("partition", "etl_inserted")
            n = after.count()
            small = n <= SMALL_BATCH
        self.written[spec.name] = Written(change, self.keep(after.coalesce(1)) if small else after, n)
        return self.written[spec.name].rows

    def batches(self, spec: TableSpec) -> list[str]:
        """Labels of the batches published into the table, empty ones included."""
        return sorted(self.wh.slots().get(spec.name, {}))

    def release(self) -> None:
        while self._kept:
            self._kept.pop().unpersist()


@dataclass(frozen=True)
class Layer:
    """One step of a batch job.

    ``build(batch, datasets)`` gets the datasets of earlier layers by table name and
    returns one DataFrame for each table: the batch's rows, or for a table merged by
    key the rows to merge.  The latter may have a boolean column ``changed``; rows
    without that mark are merged but not reported as published.  A table that the
    layer's other tables build on can be written early, with :meth:`Batch.write`.
    """

    name: str
    tables: tuple[TableSpec, ...]
    build: Callable[[Batch, dict[str, DataFrame]], dict[str, DataFrame]]
    inputs: tuple[str, ...] = ()


@dataclass
class LayerReport:
    batch_label: str
    layer: str
    reached: bool
    passed: bool | None
    published_rows: int
    failed: list[str] = field(default_factory=list)


def resolve_label(label: str | None) -> str:
    """The batch label, defaulting to the start time as YYYY-MM-DD-HH-MM-SS (UTC)."""
    return label or datetime.now(timezone.utc).strftime("%Y-%m-%d-%H-%M-%S")


def together(*calls: Callable[[], Any]) -> list:
    """Results of calls that start Spark jobs, made side by side: jobs of a small batch leave cores idle.

    Returns, or raises what a call raised, only after all have ended.
    """
    target = inheritable_thread_target(SparkSession.active())
    others = [_THREADS.submit(target(call)) for call in calls[1:]]
    try:
        return [call() for call in calls[:1]] + [other.result() for other in others]
    finally:
        wait(others)


def require_datasets(layer: str, datasets: dict[str, DataFrame], required: Iterable[str]) -> None:
    missing = [name for name in required if name not in datasets]
    if missing:
        raise ValueError(f"layer {layer}: datasets {sorted(datasets)} lack {missing}")


class BatchJob:
    """Runs layers for one batch after another against one warehouse."""

    def __init__(self, wh: Warehouse, layers: Sequence[Layer], checks: list[Check],
                 step_hook: StepHook | None = None, load_time: datetime | None = None):
        self.wh, self.layers, self.checks = wh, layers, checks
        self.step_hook = step_hook or (lambda label, step: None)
        self.load_time = load_time

    def _check(self, layer: Layer, datasets: dict[str, DataFrame], results: list) -> None:
        """Run the layer's checks and add to ``results``."""
        checks = [c for c in self.checks if c.layer == layer.name and c.dataset in datasets]
        if not checks:
            return
        rows = run_checks(datasets, checks).collect()
        results += [(layer.name, *row) for row in rows]
        if failed := failed_checks(rows):
            raise InvalidData(layer.name, failed)

    def _run_layer(self, batch: Batch, layer: Layer, datasets: dict[str, DataFrame], results: list) -> int:
        require_datasets(layer.name, datasets, layer.inputs)
        with publish.dynamic_overwrite(self.wh.spark), fewer_kept_partitions(self.wh.spark):
            built = layer.build(batch, {name: datasets[name] for name in layer.inputs})
            require_datasets(layer.name, built, [spec.name for spec in layer.tables])
            together(*[partial(batch.write, spec, built[spec.name])
                       for spec in layer.tables if spec.name not in batch.written])
        written = {spec.name: batch.written[spec.name] for spec in layer.tables}
        for name in written:
            self.step_hook(batch.label, f"{layer.name}:{name}_written")
        rows = {name: table.rows for name, table in written.items()}
        self._check(layer, rows, results)
        self.wh.switch([table.change for table in written.values()])
        self.step_hook(batch.label, f"{layer.name}:published")
        datasets |= rows
        published = sum(table.count for table in written.values())
        log.info("published %s %s: %s rows", layer.name, batch.label, published)
        return published

    def run(self, label: str | None = None) -> list[LayerReport]:
        """Run the layers for one label; returns one report per layer.

        A failed check raises :class:`InvalidData`, which carries the reports.
        """
        batch = Batch(resolve_label(label), self.wh, self.load_time)
        reports: list[LayerReport] = []
        datasets: dict[str, DataFrame] = {}
        results: list[tuple] = []
        failure: InvalidData | None = None
        # Results of an earlier run must not stay for layers that this one may not reach.
        if self.wh.slots().get(VALIDATION_RESULTS.name, {}).get(batch.label):
            self.wh.switch([Change(VALIDATION_RESULTS, {batch.label: ""})])
        try:
            for layer in self.layers:
                if failure:
                    reports.append(LayerReport(batch.label, layer.name, False, None, 0))
                    continue
                try:
                    rows = self._run_layer(batch, layer, datasets, results)
                    reports.append(LayerReport(batch.label, layer.name, True, True, rows))
                except InvalidData as err:
                    log.warning("batch %s: %s", batch.label, err)
                    reports.append(LayerReport(batch.label, layer.name, True, False, 0, err.failed))
                    failure = err
        finally:
            batch.release()
            if results:
                stored = publish.small_table(self.wh.spark, results, VALIDATION_RESULTS.columns)
                publish.replace_partition(self.wh, VALIDATION_RESULTS, publish.stamp(stored, batch.label, self.load_time),
                                          batch.label, len(results))
        self.step_hook(batch.label, "finished")
        if failure:
            failure.reports = reports
            raise failure
        return reports


def record_finished(wh: Warehouse, label: str, outcome: str) -> None:
    row = publish.small_table(wh.spark, [(label, outcome)], RUN_LEDGER.columns)
    publish.replace_partition(wh, RUN_LEDGER, publish.stamp(row, label), label, 1)


def finished_batches(wh: Warehouse) -> dict[str, str]:
    """Labels of finished batches, with their outcome: ``passed`` or ``stopped`` by a failed check."""
    return {r.batch_label: r.outcome for r in wh.table(RUN_LEDGER).select("batch_label", "outcome").collect()}


def replay(job: BatchJob, labels: list[str], resume: bool = False) -> list[LayerReport]:
    """Run each label in order from the warehouse's current state.

    With ``resume`` the batches the run ledger marks as finished are
    skipped, so a stopped replay restarts at the interrupted batch.
    """
    done = finished_batches(job.wh) if resume else {}
    reports: list[LayerReport] = []
    for label in labels:
        if label in done:
            continue
        try:
            batch = job.run(label)
        except InvalidData as failure:
            batch = failure.reports
        reports.extend(batch)
        record_finished(job.wh, label, "passed" if all(r.passed for r in batch) else "stopped")
    return reports
