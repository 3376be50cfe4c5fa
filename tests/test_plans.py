"""Plan checks: jobs expressible as DataFrame expressions must not run Python in their tasks."""

import re

import pytest

from fathom.plans import happiness

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = happiness.happiness_income_ols(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year" in plan.split("PushedFilters:")[1]
    assert "population" not in plan.split("ReadSchema:")[1].split("\n")[0]
