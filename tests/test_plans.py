"""Plan shape: native jobs stay in the JVM, and nothing funnels a whole table into one task."""

from __future__ import annotations

import pytest

from testdata import data_root
from test_oracle_sql import MODULES

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "PythonUDTF")
# The per-task setup and teardown map runs a Python function on purpose.
PYTHON_JOBS = {"map_with_setup"}
SIDE_EFFECT_JOBS = {"readings_catalog_load", "resumable_sensor_count"}


def all_jobs():
    out = []
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "root") and name not in SIDE_EFFECT_JOBS
                    and name != "readings"):
                out.append(pytest.param(fn, id=name))
    return out


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", all_jobs())
def test_plan_shape(spark, fn):
    plan = physical_plan(fn(spark, data_root("sf0.001")))
    if fn.__name__ not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a per-bucket summary may be gathered into one partition.
            below = "\n".join(lines[i + 1:i + 4])
            assert "Aggregate" in below, "\n".join(lines[max(0, i - 3):i + 4])


def test_filters_and_columns_reach_the_scan(spark):
    from tidewater.plans import sensors
    plan = physical_plan(sensors.high_vc_sums(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(vc), GreaterThanOrEqual(vc,20)]" in plan
    assert "ReadSchema: struct<sensor_id:string,vc:int>" in plan
