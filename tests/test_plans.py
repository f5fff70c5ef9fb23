"""Plan checks: no Python evaluation, no cartesian products or nested-loop joins, and scans
that read only the columns a query needs."""

from __future__ import annotations

import contextlib
import io
import inspect

import pytest

from ticklens.plans import queries

NAMES = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in ("tick_log",)
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_pairwise_operators(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_tick_log_scan_is_pruned(spark, small_dir):
    plan = _plan(queries.tick_log_landing(spark, small_dir))
    assert "ReadSchema: struct<msg_offset:bigint,log_time:timestamp,msg_value:string>" in plan
    plan = _plan(queries.decode_ticks(spark, small_dir))
    assert "ReadSchema: struct<msg_offset:bigint,msg_value:string>" in plan
