"""Names of the runnable jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import audit_queries as aq
from strata.plans import dimension_queries as dq
from strata.plans import order_queries as oq
from strata.plans import quality_queries as qq
from strata.plans import synthetic_queries as sq
from strata.plans import warehouse_queries as wq

Job = Callable[[SparkSession, str], DataFrame]

FEED_JOBS: dict[str, Job] = {
    "scd2_dimension": dq.scd2_dimension,
    "current_customers": dq.current_customers,
    "surrogate_keys": dq.surrogate_keys,
    "rejected_customer_rows": dq.rejected_customer_rows,
    "customer_as_of": dq.customer_as_of,
    "dimension_integrity": dq.dimension_integrity,
    "changes_unmatched": dq.changes_unmatched,
    "changes_superseding": dq.changes_superseding,
    "changes_expired": dq.changes_expired,
    "change_set": dq.change_set,
    "stale_customer_rows": dq.stale_customer_rows,
    "state_customer_counts": dq.state_customer_counts,
    "fact_orders": oq.fact_orders,
    "fact_enrich": oq.fact_enrich,
    "sales_mart": oq.sales_mart,
    "mart_reconciliation": oq.mart_reconciliation,
    "orphan_orders": oq.orphan_orders,
    "duplicate_order_ids": oq.duplicate_order_ids,
    "resent_orders": oq.resent_orders,
    "batch_landing_counts": oq.batch_landing_counts,
    "latest_batch_orders": oq.latest_batch_orders,
    "latest_batch_sales": oq.latest_batch_sales,
    "check_not_null": oq.check_not_null,
    "check_unique": oq.check_unique,
    "run_suites": qq.run_suites,
    "quality_gate": qq.quality_gate,
    "suite_candidates": qq.suite_candidates,
    "mart_restatement": aq.mart_restatement,
    "dimension_corrections": aq.dimension_corrections,
    "customer_churn_by_state": aq.customer_churn_by_state,
    "order_delivery_lag": aq.order_delivery_lag,
    "orders_as_placed": aq.orders_as_placed,
    "late_batches": aq.late_batches,
    "order_cohorts": aq.order_cohorts,
    "close_removed_customers": dq.close_removed_customers,
    "gen_customers": sq.gen_customers,
    "gen_orders": sq.gen_orders,
}


WAREHOUSE_JOBS: dict[str, Job] = {
    "replace_partition": wq.replace_partition,
    "upsert": wq.upsert,
    "bronze_load": wq.bronze_load,
    "silver_load": wq.silver_load,
    "gold_load": wq.gold_load,
    "batch_run": wq.batch_run,
    "replay_batches": wq.replay_batches,
    "validation_history": wq.validation_history,
    "serving_sales_mart": wq.serving_sales_mart,
    "backfill_batch": wq.backfill_batch,
    "daily_batch": wq.daily_batch,
    "resume_replay": wq.resume_replay,
    "rebuild_silver": wq.rebuild_silver,
    "repair_failed_batches": wq.repair_failed_batches,
    "roll_back_batches": wq.roll_back_batches,
    "layer_tables": wq.layer_tables,
    "item_sales_job": wq.item_sales_job,
}


def all_jobs() -> dict[str, Job]:
    return {**FEED_JOBS, **WAREHOUSE_JOBS}
