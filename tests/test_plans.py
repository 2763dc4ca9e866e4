"""Physical-plan checks: jobs stay in the JVM and never number the data in
one task."""

import re

import pytest

from brigade.jobs import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["prepare_order_items", "dense_event_ids", "history_count_windows", "restaurant_count_windows"])
def test_data_windows_are_keyed_by_bucket(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.split("\n") if "windowspecdefinition" in line]
    assert windows
    for line in windows:
        assert "_bucket" in line, line
