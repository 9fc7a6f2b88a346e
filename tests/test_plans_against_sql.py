"""Tests that every plan with a reference SQL query returns the same rows as that query."""

import pytest

from isotherm.plans.catalogue import get_all_plans, get_plan_sql
from tests.comparing import assert_same_rows, run_sql

PLANS = {name: plan for name, plan in get_all_plans().items() if get_plan_sql(plan)}


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["archive", "awkward"])
def test_plan_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, get_plan_sql(PLANS[name]))
    assert expected.num_rows > 0
    assert_same_rows(PLANS[name](spark, data_dir), expected)
