"""Plan shape: no Python in the hot path, pruned scans, no nested-loop joins."""

import pytest

from strata.jobs import FEED_JOBS

from helpers import plan_text

@pytest.mark.parametrize("name", sorted(FEED_JOBS))
def test_plan_shape(spark, root, name):
    plan = plan_text(FEED_JOBS[name](spark, f"{root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_mart_scan_reads_only_needed_columns(spark, root):
    plan = plan_text(FEED_JOBS["sales_mart"](spark, f"{root}/sf0.001"))
    order_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_id" in line]
    assert not order_scans, "the mart must not read order ids"


def test_newest_batch_filter_is_a_scalar_subquery(spark, root):
    plan = plan_text(FEED_JOBS["latest_batch_orders"](spark, f"{root}/sf0.001"))
    assert "Subquery" in plan
