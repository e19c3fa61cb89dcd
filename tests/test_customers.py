"""Month-end totals, customer scores and spend around joining, on sales made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from platewise.operators import customers
from platewise.sources.schemas import MEMBERS, MENU, RESTAURANT_SALES

DAY = dt.date(2021, 1, 1)


def sales(spark, made):
    return spark.createDataFrame(made, RESTAURANT_SALES).repartition(8)


def after(days):
    return DAY + dt.timedelta(days=days)


def test_scores_match_brute_force_with_ties_free_items_and_a_hot_customer(spark):
    pick = random.Random(6)
    menu = [(1, "free", Decimal("0.00")), (2, "tea", Decimal("0.01")), (3, "ramen", Decimal("12.50")),
            (4, "banquet", Decimal("9999999999.99"))]
    made = [("A", after(pick.randrange(300)), 3) for _ in range(5000)]
    made += [(f"C{n}", after(pick.randrange(20)), pick.choice([1, 1, 2, 3, 3, 4])) for n in range(400) for _ in range(n % 4 + 1)]
    price = {i: p for i, _, p in menu}
    visits, spent = defaultdict(set), defaultdict(Decimal)
    for customer, day, item in made:
        visits[customer].add(day)
        spent[customer] += price[item]
    figures = {c: (max(days), len(days), spent[c]) for c, days in visits.items()}

    def score(measure, customer):
        own = figures[customer][measure]
        return 1 + 5 * sum(f[measure] < own for f in figures.values()) // len(figures)

    noise = [(None, after(400), 3), ("D", after(400), 99), ("E", after(400), None)]
    got = customers.customer_rfm_scores(sales(spark, made + noise), spark.createDataFrame(menu, MENU)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {
        c: (*figures[c], score(0, c), score(1, c), score(2, c)) for c in figures
    }


@pytest.mark.parametrize("made", [[], [("A", DAY, 1), ("A", DAY, 1)]])
def test_no_customers_give_no_scores_and_a_single_one_the_lowest(spark, made):
    menu = spark.createDataFrame([(1, "tea", Decimal("2.00"))], MENU)
    got = [tuple(r) for r in customers.customer_rfm_scores(sales(spark, made), menu).collect()]
    assert got == ([("A", DAY, 1, Decimal("4.00"), 1, 1, 1)] if made else [])


def test_totals_tell_items_of_one_name_and_members_of_a_day_apart(spark):
    menu = [(1, "tea", Decimal("2.00")), (2, "tea", Decimal("3.00")), (3, "Tea", Decimal("5.00"))]
    made = [("A", after(0), 1), ("A", after(0), 1), ("A", after(1), 2), ("B", after(1), 3), (None, after(31), 1)]
    got = customers.monthly_sales_totals(
        sales(spark, made), spark.createDataFrame(menu, MENU), spark.createDataFrame([("A", after(1)), ("B", None)], MEMBERS)
    ).collect()
    totals = {tuple(r[:3]): (r.items_sold, r.revenue, r.buyers) for r in got}
    january, february = DAY, dt.date(2021, 2, 1)
    assert len(totals) == len(got)
    assert totals[january, "tea", "N"] == (2, Decimal(4), 1)
    assert totals[january, "tea", "Y"] == (1, Decimal(3), 1)
    assert totals[january, "tea", None] == (3, Decimal(7), 1)
    assert totals[january, None, "N"] == (3, Decimal(9), 2)
    assert totals[february, None, None] == (1, Decimal(2), 0)
    assert totals[None, None, None] == (5, Decimal(14), 2)
    assert (february, "Tea", None) not in totals


def test_periods_count_silent_members_and_only_whole_periods(spark):
    menu = spark.createDataFrame([(1, "tea", Decimal("0.05"))], MENU)
    members = [("A", after(30)), ("B", after(31)), ("C", None), ("D", after(4000))]
    made = [("X", after(0), None), ("X", after(89), 9)]  # the history has 90 days
    made += [("A", after(29), 1), ("A", after(30), 1), ("A", after(59), 1), ("A", after(60), 1), ("A", after(60), 9)]
    made += [("B", after(0), 1), ("B", after(61), 1), ("C", after(40), 1), ("a", after(40), 1)]
    got = customers.spend_around_joining(sales(spark, made), menu, spark.createDataFrame(members, MEMBERS))
    # B's third period would end a day after the history does. D joins long after it.
    assert sorted(tuple(r) for r in got.collect()) == [
        (-133, 1, 0, Decimal(0), Decimal(0)),
        (-132, 1, 0, Decimal(0), Decimal(0)),
        (-1, 2, 1, Decimal("0.05"), Decimal("0.03")),
        (0, 2, 1, Decimal("0.10"), Decimal("0.05")),
        (1, 1, 1, Decimal("0.05"), Decimal("0.05")),
    ]


def test_totals_do_not_repeat_every_customer_for_each_subtotal(spark):
    sales = spark.createDataFrame([], "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([], "product_id int, product_name string, price int")
    members = spark.createDataFrame([], "customer_id string, join_date date")
    plan = customers.monthly_sales_totals(sales, menu, members)._jdf.queryExecution().optimizedPlan().toString()
    (expand,) = [line for line in plan.splitlines() if "Expand" in line]
    assert "customer_id" not in expand
