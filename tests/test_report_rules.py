"""Rules of single reports, each on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from platewise.operators import cleaning, couriers, ingredients, loyalty, orders, pricing, tables
from platewise.sources import schemas
from platewise.sources.store import read_current, replace_table

DAY = dt.date(2021, 1, 1)
NOON = dt.datetime(2021, 1, 1, 12, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def lines(spark, *made):
    """Order lines given as (order_id, customer_id, pizza_id, exclusions, extras)."""
    return cleaning.clean_customer_orders(spark.createDataFrame([(*m, NOON) for m in made], schemas.CUSTOMER_ORDERS))


def records(spark, *made, corrected=True):
    """Dispatch records given as (order_id, runner_id, pickup, distance, duration, cancellation)."""
    return cleaning.clean_runner_orders(spark.createDataFrame(list(made), schemas.RUNNER_ORDERS), corrected=corrected)


def test_mean_speed_of_exactly_half_a_cent_rounds_up(spark):
    trips = records(
        spark,
        (1, 1, "2021-01-01 12:10:00", "10.3km", "30 minutes", None),
        (2, 1, "2021-01-01 13:10:00", "10.4km", "30 minutes", None),
    )
    assert rows(couriers.avg_runner_speed(trips)) == [(1, Decimal("0.35"))]


def test_topping_usage_skips_unknown_pizzas_and_excluded_toppings(spark):
    made = lines(spark, (1, 7, 1, "4", "5"), (1, 7, 99, None, "5"), (2, 7, 1, None, None))
    sent = records(spark, (1, 1, None, None, None, None), (2, 1, None, None, None, "Customer Cancellation"))
    recipes = spark.createDataFrame([(1, "4, 4, 6")], schemas.PIZZA_RECIPES)
    toppings = spark.createDataFrame([(4, "Cheese"), (5, "Ham"), (6, "Basil"), (7, "Corn")], schemas.PIZZA_TOPPINGS)
    used = ingredients.topping_usage_delivered(made, sent, recipes, toppings)
    assert rows(used) == [(5, "Ham", 1), (6, "Basil", 1)]
    ranked = ingredients.topping_usage_ranked(made, sent, recipes, toppings).collect()
    assert [tuple(r) for r in ranked] == [(1, 6, "Basil", 1), (1, 5, "Ham", 1), (2, 4, "Cheese", 0), (2, 7, "Corn", 0)]


def test_repeated_topping_id_gives_both_names(spark):
    toppings = spark.createDataFrame([(4, "Cheese"), (4, "Kaas")], schemas.PIZZA_TOPPINGS)
    names = spark.createDataFrame([(1, "Meatlovers")], schemas.PIZZA_NAMES)
    label = ingredients.order_line_labels_corrected(lines(spark, (1, 7, 1, "4", None)), names, toppings)
    assert rows(label) == [(1, "Meatlovers - Exclude Cheese, Kaas")]


def test_unnamed_product_earns_the_base_rate(spark):
    sales = spark.createDataFrame([("A", DAY, 1), ("A", DAY, 2)], schemas.RESTAURANT_SALES)
    menu = spark.createDataFrame([(1, None, Decimal(5)), (2, "sushi", Decimal(3))], "product_id long, product_name string, price decimal(12,2)")
    members = spark.createDataFrame([("A", dt.date(2021, 3, 1)), ("B", None)], schemas.MEMBERS)
    assert rows(loyalty.loyalty_points(sales, menu)) == [("A", Decimal("110.00"))]
    assert rows(loyalty.promo_points(sales, menu, members)) == [("A", Decimal("110.00"))]


def test_card_tiers_start_at_their_points(spark):
    menu = spark.createDataFrame([(1, "ramen", Decimal("100.00")), (2, "roll", Decimal("99.99"))], schemas.MENU)
    sales = [("A", DAY, 1), ("B", DAY, 2)] + [("C", DAY, 1)] * 5
    members = spark.createDataFrame([(c, dt.date(2021, 3, 1)) for c in "ABCD"], schemas.MEMBERS)
    report = loyalty.member_tier_report(spark.createDataFrame(sales, schemas.RESTAURANT_SALES), menu, members)
    assert rows(report) == [
        ("A", Decimal("1000.00"), "Silver"),
        ("B", Decimal("999.90"), "Bronze"),
        ("C", Decimal("5000.00"), "Gold"),
        ("D", Decimal("0.00"), "Bronze"),
    ]


def test_null_dates_are_no_visit_and_no_earlier_sale(spark):
    schema = "customer_id string, order_date date, product_id long"
    sales = spark.createDataFrame([("A", None, 1), ("A", DAY, 1)], schema)
    menu = spark.createDataFrame([(1, "ramen", Decimal(5))], schemas.MENU)
    members = spark.createDataFrame([("A", DAY)], schemas.MEMBERS)
    assert rows(loyalty.visit_days(sales)) == [("A", 1)]
    ranked = loyalty.member_purchase_ranking(sales, menu, members).where("member = 'Y'")
    assert [r.ranking for r in ranked.collect()] == [1]


def test_report_counts_lines_without_a_pizza_id(spark):
    made = lines(spark, (1, 7, None, None, None), (1, 7, 2, None, None))
    sent = records(spark, (1, 3, "2021-01-01 12:10:00", "10km", "20", None))
    ratings = spark.createDataFrame([(1, 5), (1, 5)], schemas.RATINGS)
    report = pricing.delivery_report(ratings, sent, made, corrected=True)
    assert rows(report) == [(1, 7, 3, 5, "2021-01-01 12:10:00", 10, 20, Decimal("0.50"), 2)]


def test_weekly_activity_keeps_years_apart(spark):
    sent = records(
        spark,
        (1, 3, "2020-12-31 23:50:00", "10km", "20", None),
        (2, 3, "2021-01-01 00:10:00", "2.5km", "100", None),
        (3, 3, "2021-01-07 10:00:00", "null", "null", None),
        (4, 3, "null", "null", "null", None),
        (5, 3, "2021-01-02 10:00:00", "9km", "9", "Customer Cancellation"),
    )
    assert rows(couriers.runner_weekly_activity(sent)) == sorted([
        (3, 2020, "53", 1, Decimal("10.000"), 20),
        (3, 2021, "01", 2, Decimal("2.500"), 100),
        (3, None, None, 1, Decimal("0.000"), 0),
    ], key=str)


def test_largest_order_counts_delivered_lines_only(spark):
    made = lines(spark, *[(1, 7, 1, None, None)] * 3, *[(2, 7, 1, None, None)] * 5)
    sent = records(spark, (1, 1, None, None, None, None), (2, 1, None, None, None, "Customer Cancellation"))
    assert rows(orders.largest_delivered_order(made, sent)) == [(1, 3)]


def test_ratings_are_replaced_and_survive_a_failed_write(spark, tmp_path):
    path = str(tmp_path / "ratings")
    first = spark.createDataFrame([(1, 5), (1, 5), (2, None)], schemas.RATINGS)
    assert rows(tables.write_ratings(first, path)) == rows(first)
    again = tables.write_ratings(read_current(spark, path, schemas.RATINGS), path)
    assert rows(again) == rows(first)
    with pytest.raises(Exception):
        replace_table(again.selectExpr("raise_error('made-up failure') AS order_id", "rating"), path)
    assert rows(read_current(spark, path, schemas.RATINGS)) == rows(first)
    assert tables.write_ratings(first.limit(0), path).count() == 0
    assert read_current(spark, path, schemas.RATINGS).count() == 0


def test_appending_keeps_old_rows_and_repeats(spark, tmp_path):
    names = spark.createDataFrame([(1, "Meatlovers")], schemas.PIZZA_NAMES)
    new = spark.createDataFrame([(2, "Made-up special")], schemas.PIZZA_NAMES)
    path = str(tmp_path / "names")
    tables.append_pizza_names(names, new, path)
    twice = tables.append_pizza_names(names, new, path)
    assert rows(twice) == [(1, "Meatlovers"), (2, "Made-up special"), (2, "Made-up special")]


def test_repeated_order_id_is_reported(spark):
    raw = spark.createDataFrame([(1, 1, None, None, None, None)] * 2, schemas.RUNNER_ORDERS)
    with pytest.raises(Exception, match="order_id"):
        tables.store_clean_records(raw)
