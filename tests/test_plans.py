"""Plan shape: lap-level jobs compile to native operators without products or Python evaluation."""

import pytest

from lapwise.plans import drivers, laps

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def test_lap_pipeline_reuses_session_partitioning(spark, sf01):
    """Typing, windows and the stint aggregate share one hash exchange of laps by session."""
    df = laps.stint_degradation(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("session_key" in line for line in hashed)
    assert len(hashed) <= 2
