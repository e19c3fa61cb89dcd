"""The sketch estimates stay within their error bounds of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.plans import jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_visit_days_estimate_within_five_percent(spark, folder):
    exact = jobs.visit_days(spark, folder)
    estimate = jobs.approx_visit_days(spark, folder)
    assert estimate.columns == ["customer_id", "visit_days_estimate"]
    both = exact.join(estimate, exact.customer_id.eqNullSafe(estimate.customer_id), "full")
    rows = both.select(
        F.col("visit_days").alias("exact"), F.col("visit_days_estimate").alias("est")
    ).collect()
    assert rows and all(r.exact is not None and r.est is not None for r in rows)
    assert all(abs(r.est - r.exact) <= 0.05 * r.exact for r in rows)


def test_unique_orders_estimate_within_two_percent(spark, folder):
    exact = jobs.unique_orders(spark, folder).collect()[0][0]
    (row,) = jobs.approx_unique_orders(spark, folder).collect()
    assert abs(row.orders_estimate - exact) <= 0.02 * exact


def test_repeated_rows_do_not_raise_estimates(spark, sf001):
    from platewise.operators import loyalty, orders
    from platewise.sources.tables import Tables

    t = Tables(spark, sf001)
    sales, lines = t.restaurant_sales, t.customer_orders
    once = loyalty.approx_visit_days(sales)
    thrice = loyalty.approx_visit_days(sales.unionAll(sales).unionAll(sales))
    diff = once.join(thrice.withColumnRenamed("visit_days_estimate", "e3"),
                     once.customer_id.eqNullSafe(thrice.customer_id))
    assert diff.where(F.col("visit_days_estimate") != F.col("e3")).count() == 0
    # Merged sketches may take another estimator path than a single one, so
    # the doubled input may move the estimate by a fraction of its error.
    (one,) = orders.approx_unique_orders(lines).collect()
    (two,) = orders.approx_unique_orders(lines.unionAll(lines)).collect()
    assert abs(two.orders_estimate - one.orders_estimate) <= 0.002 * one.orders_estimate
