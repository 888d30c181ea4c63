"""Plan checks: the queries stay inside the JVM and never pair rows or gather them in one task."""

import pytest

from oracle import data_dir
from test_queries_sql import PARAMS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_plan_shape(spark, mod, name):
    plan = physical_plan(getattr(mod, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            # An unpartitioned window is allowed only over per-partition row counts (key numbering).
            assert not spec.startswith(("specifiedwindowframe", "ORDER")) or "_part" in spec, f"{name}: {line}"
