"""Physical plans: work stays in the JVM, filters and projections reach the scan."""

import contextlib
import io
import os
import re

import pytest
from shelfcast.plans import demand, prices
from shelfcast.plans.common import lines


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_demand_shuffles_twice(spark, small_dir):
    plan = formatted_plan(demand.daily_demand_table(spark, small_dir))
    assert plan.count("Exchange (") == 2
    assert "HashAggregate" in plan and "partial_" in plan


def test_price_levels_group_prices_of_classes_not_of_items(spark, small_dir):
    """Rows are copied once per level, so they must be few by then."""
    plan = formatted_plan(prices.median_price_levels_table(spark, small_dir))
    keys = [re.findall(r"(\w+)#", line) for line in plan.splitlines() if line.startswith("Keys [")]
    assert ["dept_name", "class_name", "price_base"] in keys
