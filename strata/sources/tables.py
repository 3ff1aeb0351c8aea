"""The warehouse's tables: specs, catalog registration and re-attachment.

A table's rows lie in Parquet files split by batch label or, for tables merged by
key, by bucket.  Each part of a table has two slots, and a small file in the
warehouse's folder says which slot holds its current rows.  Publishing writes the
free slots of the parts it changes, then replaces that file: all changes show at
once, a stop before that leaves the old rows, and the former slot stays readable
for queries that began earlier.

Readers use a view per table, which selects the current slots.  Its condition is on
partition columns alone, so Spark reads no other files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources import fs

REPLACE_PARTITION = "replace_partition"
UPSERT = "upsert"
AUDIT = "etl_inserted TIMESTAMP, `partition` STRING"


def quote(identifier: str) -> str:
    """Quote a catalog identifier (names are never pasted in raw)."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: str                # DDL of the data columns, audit columns excluded
    keys: tuple[str, ...]
    mode: str                   # REPLACE_PARTITION (whole batches) or UPSERT (by key)
    bucket_by: str = ""         # for UPSERT: rows with equal keys must agree on this column
    buckets: int = 16           # choose it so that a bucket is a few hundred MB

    @property
    def part(self) -> str:
        """The column that splits the table into parts."""
        return "bucket" if self.mode == UPSERT else "partition"

    @property
    def ddl_columns(self) -> str:
        return f"{self.columns}, {AUDIT}"

    @property
    def column_names(self) -> list[str]:
        return StructType.fromDDL(self.ddl_columns).fieldNames()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")


CUSTOMER = TableSpec(
    "customer", "bronze",
    "id BIGINT, first_name STRING, last_name STRING, state_id STRING, "
    "datetime_created TIMESTAMP, datetime_updated TIMESTAMP",
    keys=("id", "partition"), mode=REPLACE_PARTITION)
ORDERS = TableSpec(
    "orders", "bronze",
    "order_id STRING, customer_id BIGINT, item_id STRING, item_name STRING, "
    "delivered_on TIMESTAMP, datetime_order_placed TIMESTAMP",
    keys=("order_id", "partition"), mode=REPLACE_PARTITION)
DIM_CUSTOMER = TableSpec(
    "dim_customer", "silver",
    "id BIGINT, customer_surrogate_id STRING, first_name STRING, last_name STRING, "
    "state_id STRING, datetime_created TIMESTAMP, datetime_updated TIMESTAMP, "
    "current BOOLEAN, valid_from TIMESTAMP, valid_to TIMESTAMP, "
    "sent_in STRING",           # the newest batch that sent the version
    keys=("customer_surrogate_id",), mode=UPSERT, bucket_by="id")
FCT_ORDERS = TableSpec(
    "fct_orders", "silver",
    "order_id STRING, customer_id BIGINT, item_id STRING, item_name STRING, "
    "delivered_on TIMESTAMP, datetime_order_placed TIMESTAMP, customer_surrogate_id STRING",
    keys=("order_id",), mode=REPLACE_PARTITION)
SALES_MART = TableSpec(
    "sales_mart", "gold",
    "deliver_date DATE, state_id STRING, num_orders BIGINT",
    keys=("deliver_date", "state_id", "partition"), mode=REPLACE_PARTITION)
VALIDATION_RESULTS = TableSpec(
    "validation_results", "audit",
    "layer STRING, dataset STRING, `check` STRING, column_name STRING, row_count BIGINT, "
    "unexpected_count BIGINT, success BOOLEAN",
    keys=("partition", "layer", "dataset", "check", "column_name"), mode=REPLACE_PARTITION)
RUN_LEDGER = TableSpec(
    "run_ledger", "audit", "batch_label STRING, outcome STRING",
    keys=("partition",), mode=REPLACE_PARTITION)
REJECTED_CUSTOMERS = TableSpec(
    "rejected_customers", "audit", f"{CUSTOMER.columns}, reason STRING", keys=(), mode=REPLACE_PARTITION)
REJECTED_ORDERS = TableSpec(
    "rejected_orders", "audit", f"{ORDERS.columns}, reason STRING", keys=(), mode=REPLACE_PARTITION)

LAYER_TABLES = {"bronze": (CUSTOMER, ORDERS), "silver": (DIM_CUSTOMER, FCT_ORDERS),
                "gold": (SALES_MART,)}
ALL_TABLES = (CUSTOMER, ORDERS, DIM_CUSTOMER, FCT_ORDERS, SALES_MART, VALIDATION_RESULTS, RUN_LEDGER,
              REJECTED_CUSTOMERS, REJECTED_ORDERS)

SERVING = "serving"
#: Bytes of stored files, both slots counted, up to which a table counts as small.
SMALL_TABLE = 32 << 20


@dataclass(frozen=True)
class Change:
    """Slots written for parts of a table ("" for no rows); ``whole`` if there are no other parts."""

    spec: TableSpec
    slots: dict[str, str]
    whole: bool = False


@dataclass
class Warehouse:
    """A set of warehouse tables under one storage root and catalog database.

    One writer at a time; readers may run whenever they like.
    """

    spark: SparkSession
    root: str
    database: str
    serving_database: str = ""

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        if not self.serving_database:
            self.serving_database = f"{self.database}_bi"

    # -- naming ---------------------------------------------------------
    def table_name(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{quote(self.database)}.{quote(name)}"

    def files_name(self, spec: TableSpec) -> str:
        return self.table_name(f"{spec.name}_files")

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def table(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.table_name(spec))

    def in_buckets(self, spec: TableSpec, buckets: list[int]) -> DataFrame:
        """The current rows of some buckets; only their files are read."""
        slots = self.slots().get(spec.name, {})
        return self._in_slots(spec, {str(b): slots.get(str(b)) for b in buckets})

    def after(self, change: Change) -> DataFrame:
        """What written slots will show: the whole table if it is merged by key, else the written batches."""
        spec = change.spec
        held = self.slots().get(spec.name, {}) if spec.mode == UPSERT and not change.whole else {}
        return self._in_slots(spec, {**held, **change.slots})

    def _in_slots(self, spec: TableSpec, slots: dict[str, str]) -> DataFrame:
        names = [f"{part}/{slot}" for part, slot in slots.items() if slot]
        return self.spark.table(self.files_name(spec)).where(
            F.concat(spec.part, F.lit("/"), "slot").isin(names)).select(*spec.column_names)

    def is_small(self, spec: TableSpec) -> bool:
        """Whether one task can read the whole table quickly."""
        return fs.size(self.spark, self.location(spec)) <= SMALL_TABLE

    # -- current slots ------------------------------------------------------
    def slots(self) -> dict[str, dict[str, str]]:
        """Per table and published part, the slot with its current rows; an empty part has none ("")."""
        return self._state()["tables"]

    def _state(self) -> dict:
        # Two files take turns, so that one is whole whenever a write stops.
        found = [{"version": 0, "tables": {}}]
        for name in "ab":
            try:
                found.append(json.loads(fs.read_text(self.spark, f"{self.root}/current-{name}.json") or "{}"))
            except ValueError:
                continue
        return max(found, key=lambda state: state.get("version", -1))

    def marks(self) -> dict[str, int]:
        """Progress that writers stored together with their changes."""
        return self._state().get("marks", {})

    def switch(self, changes: list[Change], marks: dict[str, int] | None = None) -> None:
        """Make the written slots current and store ``marks``, all at once."""
        state = self._state()
        for change in changes:
            slots = {} if change.whole else state["tables"].get(change.spec.name, {})
            state["tables"][change.spec.name] = {**slots, **change.slots}
        state["marks"] = {**state.get("marks", {}), **(marks or {})}
        state["version"] += 1
        fs.write_text(self.spark, f"{self.root}/current-{'ab'[state['version'] % 2]}.json", json.dumps(state))
        for change in changes:
            self._create_view(change.spec, state["tables"][change.spec.name])

    # -- DDL --------------------------------------------------------------
    def _create_view(self, spec: TableSpec, slots: dict[str, str]) -> None:
        names = ", ".join("'" + f"{part}/{slot}".replace("\\", "\\\\").replace("'", "\\'") + "'" for part, slot in sorted(slots.items()) if slot)
        chosen = f"concat({quote(spec.part)}, '/', slot) IN ({names})" if names else "false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(spec)} AS SELECT {', '.join(map(quote, spec.column_names))} "
                       f"FROM {self.files_name(spec)} WHERE {chosen}")

    def create(self, specs=ALL_TABLES) -> "Warehouse":
        """Create the database and any missing tables; stored rows are reattached."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.database)}")
        slots = self.slots()
        for spec in specs:
            columns = f"{spec.ddl_columns}, slot STRING" + ", bucket INT" * (spec.mode == UPSERT)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.files_name(spec)} ({columns}) USING parquet "
                           f"PARTITIONED BY ({quote(spec.part)}, slot) LOCATION '{self.location(spec)}'")
            if slots.get(spec.name):
                self.spark.sql(f"ALTER TABLE {self.files_name(spec)} RECOVER PARTITIONS")
            self._create_view(spec, slots.get(spec.name, {}))
        return self

    def _drop(self, specs) -> None:
        if self.spark.catalog.databaseExists(self.database):
            for spec in specs:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.table_name(spec)}")
                self.spark.sql(f"DROP TABLE IF EXISTS {self.files_name(spec)}")
            self._drop_database_if_empty(self.database)

    def create_layer(self, layer: str) -> None:
        """Create one layer's tables, or its view for the layer ``serving``; stored rows come back."""
        if layer == SERVING:
            self.create_serving_view()
        else:
            self.create(LAYER_TABLES[layer])

    def drop_layer(self, layer: str) -> None:
        """Take one layer out of the catalog and leave its rows in storage; an absent one is no error."""
        if layer != SERVING:
            self._drop(LAYER_TABLES[layer])
        elif self.spark.catalog.databaseExists(self.serving_database):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.serving_view}")
            self._drop_database_if_empty(self.serving_database)

    def _drop_database_if_empty(self, database: str) -> None:
        if not self.spark.sql(f"SHOW TABLES IN {quote(database)}").take(1):
            self.spark.sql(f"DROP DATABASE IF EXISTS {quote(database)}")

    def drop(self) -> None:
        """Drop the serving view, every table, and then the empty databases."""
        self.drop_layer(SERVING)
        self._drop(ALL_TABLES)

    # -- serving ------------------------------------------------------------
    @property
    def serving_view(self) -> str:
        return f"{quote(self.serving_database)}.{quote('sales_mart')}"

    def create_serving_view(self) -> str:
        """The newest mart batch as (state_id, delivery_date, num_orders).

        ``partition = (scalar subquery)`` lets the scan prune every older
        partition before reading; ``IN (subquery)`` would plan a join instead.
        """
        mart = self.table_name(SALES_MART)
        view = self.serving_view
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.serving_database)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS "
            f"SELECT state_id, deliver_date AS delivery_date, num_orders FROM {mart} "
            f"WHERE `partition` = (SELECT max(`partition`) FROM {mart})")
        return view
