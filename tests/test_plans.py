"""Plan shapes: what every batch job's physical plan must and must not contain.

* no cartesian product or nested-loop join: every join has an equality key;
* no Python evaluation: all expressions stay in the JVM and in generated code;
* no window without a partition key: a global window would pull every row
  into one task;
* one scan per source table in the jobs that list counted rows again.

The first three are checked on plans before adaptive execution rewrites them,
so they see the operators the query asks for, not the runtime choices.  The
scan count is checked on the executed plan, where shared shuffles are reused.
"""

from __future__ import annotations

import inspect
import json
import re

import pytest

from platewise.plans import jobs

FORBIDDEN = {
    "CartesianProductExec",
    "BroadcastNestedLoopJoinExec",
    "BatchEvalPythonExec",
    "ArrowEvalPythonExec",
    "FlatMapGroupsInPandasExec",
    "FlatMapCoGroupsInPandasExec",
    "MapInPandasExec",
    "AggregateInPandasExec",
    "WindowInPandasExec",
}

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
}


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _short(node) -> str:
    return node["class"].rsplit(".", 1)[-1]


def _window_specs(node):
    """The WindowSpecDefinition entries inside a window node's expressions."""
    for expr in node.get("windowExpression", []):
        for part in expr:
            if part["class"].endswith("WindowSpecDefinition"):
                yield part


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: _nodes(job(spark, sf0001)) for name, job in JOBS.items()}


def test_jobs_found():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_python(plans, name):
    found = {_short(n) for n in plans[name]} & FORBIDDEN
    assert not found, found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_windows_are_partitioned(plans, name):
    for node in plans[name]:
        kind = _short(node)
        if kind == "WindowExec":
            for spec in _window_specs(node):
                assert spec["partitionSpec"], f"{name}: window without partition key"
        elif kind == "WindowGroupLimitExec":
            assert node["partitionSpec"], f"{name}: group limit without partition key"


def _scan_columns(df, table: str) -> set[str]:
    """Columns read from ``table`` by the scans of ``df``'s physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    cols: set[str] = set()
    for line in plan.splitlines():
        if "FileScan" in line and f"/{table}.parquet]" in line:
            schema = re.search(r"ReadSchema: struct<(.*)>", line).group(1)
            cols |= {field.split(":", 1)[0] for field in schema.split(",")}
    return cols


def test_scans_read_only_needed_columns(spark, sf0001):
    assert _scan_columns(jobs.customer_spend(spark, sf0001), "restaurant_sales") == {
        "customer_id", "product_id"}
    assert _scan_columns(jobs.deliveries_per_runner(spark, sf0001), "runner_orders") == {
        "runner_id", "cancellation"}
    assert _scan_columns(jobs.runner_signups_by_week(spark, sf0001), "runners") == {
        "registration_date"}


def test_filters_reach_the_scan(spark, sf0001):
    plan = jobs.premember_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(join_date)" in plan


def test_small_dimension_tables_are_broadcast(plans):
    kinds = {_short(n) for n in plans["customer_spend"]}
    assert "BroadcastHashJoinExec" in kinds
    assert "SortMergeJoinExec" not in kinds


ONE_SCAN_PER_TABLE = [
    "first_items",
    "first_member_items",
    "last_premember_items",
    "last_premember_items_corrected",
    "sales_with_membership",
    "sales_with_membership_corrected",
    "member_purchase_ranking",
    "member_purchase_ranking_corrected",
    "order_line_arrays",
    "order_line_ingredients",
]


@pytest.mark.parametrize("name", ONE_SCAN_PER_TABLE)
def test_each_table_is_read_once(spark, sf0001, name):
    """After adaptive execution, no source table is scanned twice.

    Jobs that list rows again after counting them read each table once; any
    shared shuffle is reused rather than recomputed from a second scan.
    """
    df = JOBS[name](spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    tables = re.findall(r"Location: InMemoryFileIndex[^\[]*\[[^\]]*/([a-z_]+)\.parquet", plan)
    assert tables, plan
    assert len(tables) == len(set(tables)), sorted(tables)
