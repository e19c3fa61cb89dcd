"""Loyalty operators on a few hand-made rows with hand-computed answers.

The rows are made up for the test.  They hit the edge cases: a first-day tie
with a repeated line, a purchase on the join day, two items at one price on
one day, the bonus item inside the first week, day 7 and day 8 after joining,
the cut-off day itself, a customer who never joins, a member who never buys,
a product that is not on the menu, a guest line and a pending join date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from platewise.operators import loyalty
from platewise.sources.schemas import MEMBERS, MENU, RESTAURANT_SALES


def d(month: int, day: int) -> dt.date:
    return dt.date(2021, month, day)


SALES = [
    ("A", d(1, 2), 2), ("A", d(1, 2), 2), ("A", d(1, 2), 1),
    ("A", d(1, 10), 3),
    ("A", d(1, 12), 2), ("A", d(1, 12), 3),
    ("A", d(1, 16), 1),
    ("A", d(1, 17), 2),
    ("A", d(1, 18), 2),
    ("B", d(1, 15), 1),
    ("B", d(1, 25), 2), ("B", d(1, 25), 2),
    ("B", d(2, 1), 1),
    ("C", d(1, 3), 3),
    ("C", d(1, 4), 99),
    (None, d(1, 5), 2),
    ("E", d(1, 6), 1),
]
MENU_ROWS = [(1, "sushi", Decimal("8.00")), (2, "soup", Decimal("5.00")),
             (3, "salad", Decimal("5.00")), (4, "tea", Decimal("2.00"))]
MEMBER_ROWS = [("A", d(1, 10)), ("B", d(1, 20)), ("D", d(1, 5)), ("E", None)]


@pytest.fixture(scope="module")
def t(spark):
    class Rows:
        sales = spark.createDataFrame(SALES, RESTAURANT_SALES)
        menu = spark.createDataFrame(MENU_ROWS, MENU)
        members = spark.createDataFrame(MEMBER_ROWS, MEMBERS)

    return Rows


def as_dict(df, key="customer_id", value=None):
    value = value or df.columns[1]
    return {r[key]: r[value] for r in df.collect()}


def pairs(df):
    return sorted(((r[0], r[1]) for r in df.collect()), key=str)


def test_customer_spend(t):
    assert as_dict(loyalty.customer_spend(t.sales, t.menu)) == {
        "A": Decimal("51.00"), "B": Decimal("26.00"), "C": Decimal("5.00"),
        None: Decimal("5.00"), "E": Decimal("8.00")}


def test_visit_days_counts_unpriced_days(t):
    assert as_dict(loyalty.visit_days(t.sales)) == {"A": 6, "B": 3, "C": 2, None: 1, "E": 1}


def test_first_items_keep_ties_once(t):
    got = [p for p in pairs(loyalty.first_items(t.sales, t.menu)) if p[0] in ("A", "B", "C")]
    assert got == [("A", "soup"), ("A", "sushi"), ("B", "sushi"), ("C", "salad")]


def test_item_purchase_counts(t):
    assert as_dict(loyalty.item_purchase_counts(t.sales, t.menu), "product_name") == {
        "soup": 8, "sushi": 5, "salad": 3}
    top = loyalty.item_purchase_counts_corrected(t.sales, t.menu).collect()
    assert [(r.product_name, r.times_purchased) for r in top] == [("soup", 8)]


def test_favourite_items_keep_ties(t):
    rows = loyalty.favourite_items(t.sales, t.menu).collect()
    got = sorted((r.customer_id, r.product_name, r.times_purchased) for r in rows
                 if r.customer_id in ("A", "B", "C"))
    assert got == [("A", "soup", 5), ("B", "soup", 2), ("B", "sushi", 2), ("C", "salad", 1)]


def test_first_member_items_keep_repeats(t):
    assert pairs(loyalty.first_member_items(t.sales, t.menu, t.members)) == [
        ("A", "salad"), ("B", "soup"), ("B", "soup")]


def test_last_premember_items_both_ways(t):
    assert pairs(loyalty.last_premember_items(t.sales, t.menu, t.members)) == [
        ("A", "salad"), ("B", "sushi")]
    assert pairs(loyalty.last_premember_items(t.sales, t.menu, t.members, corrected=True)) == [
        ("A", "soup"), ("A", "soup"), ("A", "sushi"), ("B", "sushi")]


def test_premember_totals(t):
    rows = loyalty.premember_totals(t.sales, t.menu, t.members).collect()
    assert sorted((r.customer_id, r.total_items, r.total_spent) for r in rows) == [
        ("A", 3, Decimal("18.00")), ("B", 1, Decimal("8.00"))]


def test_loyalty_points(t):
    assert as_dict(loyalty.loyalty_points(t.sales, t.menu)) == {
        "A": Decimal("670.00"), "B": Decimal("420.00")}
    every = as_dict(loyalty.loyalty_points(t.sales, t.menu, customers=None))
    assert every["C"] == Decimal("50.00") and every["E"] == Decimal("160.00")


def test_promo_points_as_originally_computed(t):
    # A: 50 (two soups on one day count once) + 160 + 100 + 100 (soup and salad
    # agree in day, price and points) + 160 + 0 (day 7) + 50 (day 8).
    # E has no join date: only its sushi earns.
    assert as_dict(loyalty.promo_points(t.sales, t.menu, t.members)) == {
        "A": Decimal("620.00"), "B": Decimal("260.00"), "E": Decimal("160.00")}


def test_promo_points_corrected_scores_every_purchase(t):
    got = as_dict(loyalty.promo_points(t.sales, t.menu, t.members, corrected=True))
    assert got == {"A": Decimal("820.00"), "B": Decimal("360.00"), "E": Decimal("160.00")}


def test_sales_with_membership_flags(t):
    plain = loyalty.sales_with_membership(t.sales, t.menu, t.members).collect()
    fixed = loyalty.sales_with_membership(t.sales, t.menu, t.members, corrected=True).collect()
    # 17 lines less the unknown product; E's pending join date flags 'N'.
    assert len(plain) == len(fixed) == 16
    assert sum(r.member == "Y" for r in plain) == 13
    assert sum(r.member == "Y" for r in fixed) == 9


def test_member_purchase_ranking_both_ways(t):
    def ranks(corrected):
        rows = loyalty.member_purchase_ranking(t.sales, t.menu, t.members, corrected).collect()
        out = {}
        for r in rows:
            if r.ranking is not None:
                out.setdefault(r.customer_id, []).append(r.ranking)
        return {k: sorted(v) for k, v in out.items()}

    assert ranks(False) == {"A": [4, 5, 5, 7, 8, 9], "B": [2, 2, 4]}
    assert ranks(True) == {"A": [1, 2, 2, 4, 5, 6], "B": [1, 1, 3]}


def test_results_do_not_depend_on_partitioning(t):
    spread = t.sales.repartition(7)
    for job in (loyalty.customer_spend, loyalty.first_items, loyalty.favourite_items):
        assert sorted(map(tuple, job(spread, t.menu).collect()), key=str) == sorted(
            map(tuple, job(t.sales, t.menu).collect()), key=str)


def test_empty_sales_give_empty_results(t, spark):
    empty = spark.createDataFrame([], RESTAURANT_SALES)
    assert loyalty.customer_spend(empty, t.menu).count() == 0
    assert loyalty.favourite_items(empty, t.menu).count() == 0
    assert loyalty.promo_points(empty, t.menu, t.members).count() == 0
