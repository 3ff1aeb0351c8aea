"""Checks of the dimension of every batch in one pass, against building each dimension."""

import pytest

from strata.operators.quality import Check
from strata.plans.quality_queries import _check_dimension, _check_each_dimension
from strata.sources.feeds import Feeds, batch_labels


@pytest.mark.parametrize("kind, column", [
    ("unique", "state_id"), ("unique", "customer_surrogate_id"), ("unique", "id"), ("not_null", "last_name")])
def test_one_pass_equals_one_dimension_per_label(spark, root, kind, column):
    feeds = Feeds.in_folder(f"{root}/odd")
    customers, calendar = feeds.customers(spark), feeds.calendar(spark)
    labels = batch_labels(calendar)[:6]
    check = Check("dim_customer", "silver", kind, column)

    def counts(found):
        return {r.batch_label: (r.row_count, r.unexpected_count, r.success) for r in found.collect()
                if r.batch_label in labels and r.row_count}
    found = counts(_check_dimension(check, customers, calendar.select("batch_label")))
    assert found == counts(_check_each_dimension(check, customers, labels)) and found
