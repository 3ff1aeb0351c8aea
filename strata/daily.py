"""Run one batch against a standing warehouse, as a daily schedule does.

    python -m strata.daily <feed-folder> <warehouse-folder> [--label LABEL] [--master URL]

Tables that earlier runs left in the warehouse folder are used; missing ones
are created.  A failed quality gate ends the command with an error that names
every failed check.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.operators.quality import checks_from_suites
from strata.plans.pipeline import BatchJob, LayerReport
from strata.plans.sales import sales_layers
from strata.session import build_session
from strata.sources.feeds import Feeds
from strata.sources.tables import Warehouse


def run_batch(spark: SparkSession, folder: str, root: str, label: str | None = None,
              database: str = "strata") -> list[LayerReport]:
    """Run batch ``label`` (default: the time now) of the feeds against the warehouse at ``root``."""
    feeds = Feeds.in_folder(folder)
    warehouse = Warehouse(spark, root, database).create()
    return BatchJob(warehouse, sales_layers(feeds), checks_from_suites(feeds.suites(spark))).run(label)


def main() -> None:
    parser = argparse.ArgumentParser(prog="strata.daily")
    parser.add_argument("folder", help="folder holding the feed tables as Parquet")
    parser.add_argument("warehouse", help="folder of the warehouse, reachable by every executor")
    parser.add_argument("--label", help="batch label; by default the time now as YYYY-MM-DD-HH-MM-SS")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master, "strata-daily")
    for report in run_batch(spark, args.folder, args.warehouse, args.label):
        print(f"{report.batch_label} {report.layer}: {report.published_rows} rows published")


if __name__ == "__main__":
    main()
