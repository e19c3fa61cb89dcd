"""Relations that must hold between reports, and results that ignore partitioning.

These run on the scale folder and on the odd-rows copy of the tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators import cleaning, couriers, ingredients, orders, pricing
from platewise.plans import jobs
from platewise.sources.tables import Tables

FOLDERS = ["sf001", "odd"]


def _total(df: DataFrame, col: str):
    return df.agg(F.sum(col)).collect()[0][0]


def _value(df: DataFrame):
    return df.collect()[0][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hour_and_weekday_counts_add_up_to_all_pizzas(spark, request, folder):
    path = request.getfixturevalue(folder)
    total = _value(jobs.pizzas_ordered(spark, path))
    assert _total(jobs.pizzas_by_hour(spark, path), "pizzas") == total
    assert _total(jobs.pizzas_by_weekday(spark, path), "pizzas") == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivered_totals_agree(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    delivered = orders.delivered_lines(cleaning.clean_customer_orders(t.customer_orders),
                                       cleaning.clean_runner_orders(t.runner_orders))
    by_type = _total(jobs.delivered_by_type(spark, path), "pizzas")
    assert _total(jobs.delivered_by_customer_type(spark, path), "pizzas") == by_type
    # Modification counts need no pizza name, so they see every delivered line.
    assert _total(jobs.modification_counts(spark, path), "pizzas") == delivered.count()
    known = delivered.join(t.pizza_names.select("pizza_id"), "pizza_id").count()
    assert by_type == known


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_adds_up_to_the_flagged_sales(spark, request, folder):
    path = request.getfixturevalue(folder)
    spend = _total(jobs.customer_spend(spark, path), "total_amt_spent")
    assert spend == _total(jobs.sales_with_membership(spark, path), "price")
    assert spend == _total(jobs.sales_with_membership_corrected(spark, path), "price")


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrected_revenue_with_extras_is_at_least_gross(spark, request, folder):
    path = request.getfixturevalue(folder)
    gross = _value(jobs.gross_revenue(spark, path))
    assert _value(jobs.revenue_with_extras_corrected(spark, path)) >= gross


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_results_do_not_depend_on_partitioning(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    lines = cleaning.clean_customer_orders(t.customer_orders)
    records = cleaning.clean_runner_orders(t.runner_orders, corrected=True)
    spread_lines, spread_records = lines.repartition(7), records.repartition(5, "runner_id")
    reports = [
        lambda ln, rc: orders.delivered_by_type(ln, rc, t.pizza_names),
        lambda ln, rc: orders.modification_counts(ln, rc),
        lambda ln, rc: couriers.avg_pickup_minutes(ln, rc),
        lambda ln, rc: couriers.runner_scorecard(t.runners, rc, ln),
        lambda ln, rc: pricing.net_earnings(ln, rc, t.pizza_names),
        lambda ln, rc: ingredients.order_line_arrays(ln).select(
            "order_id", "pizza_number_in_order",
            F.array_join("exclusions", ",").alias("exclusions"),
            F.array_join("extras", ",").alias("extras")),
        lambda ln, rc: ingredients.order_line_ingredients(
            ln, t.pizza_names, t.pizza_recipes, t.pizza_toppings),
    ]
    for report in reports:
        assert _same(report(lines, records), report(spread_lines, spread_records))
