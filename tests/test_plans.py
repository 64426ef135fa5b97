"""Physical plans of the read-only jobs stay inside the JVM and never pair rows."""

import inspect

import pytest

from starhouse.plans import reports
from tests.conftest import tables

JOBS = sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
              if fn.__module__ == reports.__name__ and not name.startswith("_"))
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pairing_join_or_python(spark, name):
    df = getattr(reports, name)(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [k for k in FORBIDDEN if k in plan] == []
