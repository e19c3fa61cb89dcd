"""Every job with check SQL, paired with that SQL."""

from __future__ import annotations

from platewise.operators import (
    cleaning_sql,
    couriers_sql,
    customers_sql,
    ingredients_sql,
    intake_sql,
    orders_sql,
    planning_sql,
    tables_sql,
    trips_sql,
    visits_sql,
)
from platewise.plans import jobs
from platewise.streaming import jobs as stream_jobs

SQL_MODULES = (orders_sql, couriers_sql, ingredients_sql,
               cleaning_sql, tables_sql, visits_sql, trips_sql, intake_sql,
               customers_sql, planning_sql)


def batch_cases() -> dict:
    """Job name -> (job, SQL) for every batch job whose SQL constant shares its name."""
    cases = {}
    for module in SQL_MODULES:
        for const in dir(module):
            if not const.isupper() or const.startswith("_") or const.endswith("_CTE"):
                continue
            job = getattr(jobs, const.lower(), None)
            if job is not None:
                cases[const.lower()] = (job, getattr(module, const))
    return cases


STREAM_CASES = {
    "stream_clean_customer_orders": (stream_jobs.stream_clean_customer_orders,
                                     cleaning_sql.CLEAN_CUSTOMER_ORDERS),
    "stream_clean_runner_orders": (stream_jobs.stream_clean_runner_orders,
                                   cleaning_sql.CLEAN_RUNNER_ORDERS),
    "stream_hourly_line_counts": (stream_jobs.stream_hourly_line_counts,
                                  orders_sql.HOURLY_LINE_COUNTS),
    "stream_runner_delivery_counts": (stream_jobs.stream_runner_delivery_counts,
                                      couriers_sql.RUNNER_DELIVERY_COUNTS),
}
