"""Delivery operators on a few hand-made rows with hand-computed answers.

The rows are made up for the test.  Order 2 holds a repeated line and a line
whose exclusions say 'null'; order 3 is picked up after midnight with a
three-digit duration and a 'null' cancellation; order 4 is cancelled.  The
empty text, 'null' and null spellings of 'no change' all occur, as do
distances with and without 'km'.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from platewise.operators import cleaning, couriers, ingredients, orders, pricing
from platewise.sources.schemas import (
    CUSTOMER_ORDERS,
    PIZZA_NAMES,
    PIZZA_RECIPES,
    PIZZA_TOPPINGS,
    RUNNER_ORDERS,
    RUNNERS,
)


def ts(month: int, day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, minute)


LINES = [
    (1, 11, 1, "", "", ts(1, 3, 18, 0)),
    (2, 11, 1, "2", "1, 10", ts(1, 4, 12, 30)),
    (2, 11, 1, "2", "1, 10", ts(1, 4, 12, 30)),
    (2, 11, 2, "null", None, ts(1, 4, 12, 30)),
    (3, 12, 2, "3", "null", ts(1, 4, 23, 50)),
    (4, 12, 1, None, "1", ts(1, 9, 18, 10)),
]
RECORDS = [
    (1, 1, "2021-01-03 18:10:40", "10km", "20 minutes", ""),
    (2, 1, "2021-01-04 13:45:00", "12.5 km", "25mins", None),
    (3, 2, "2021-01-05 00:05:00", "30", "120", "null"),
    (4, 2, "null", "null", "null", "Customer Cancellation"),
]
NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 2"), (2, "2, 3, 10")]
TOPPINGS = [(1, "Bacon"), (2, "Cheese"), (3, "Basil"), (10, "Olives")]
RUNNER_ROWS = [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 7)),
               (3, dt.date(2021, 1, 8)), (4, dt.date(2022, 1, 2))]


@pytest.fixture(scope="module")
def t(spark):
    class Rows:
        lines = cleaning.clean_customer_orders(spark.createDataFrame(LINES, CUSTOMER_ORDERS))
        raw_records = spark.createDataFrame(RECORDS, RUNNER_ORDERS)
        records = cleaning.clean_runner_orders(raw_records)
        fixed = cleaning.clean_runner_orders(raw_records, corrected=True)
        names = spark.createDataFrame(NAMES, PIZZA_NAMES)
        recipes = spark.createDataFrame(RECIPES, PIZZA_RECIPES)
        toppings = spark.createDataFrame(TOPPINGS, PIZZA_TOPPINGS)
        runners = spark.createDataFrame(RUNNER_ROWS, RUNNERS)

    return Rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def by_first(df):
    return {r[0]: r[1] for r in df.collect()}


def test_cleaning(t):
    recs = {r.order_id: r for r in t.records.collect()}
    assert [recs[i].distance_km for i in (1, 2, 3, 4)] == [
        Decimal("10.000"), Decimal("12.500"), Decimal("30.000"), None]
    assert [recs[i].duration_min for i in (1, 2, 3, 4)] == [20, 25, 12, None]
    assert [recs[i].cancellation for i in (1, 2, 3, 4)] == [
        None, None, None, "Customer Cancellation"]
    assert recs[4].pickup_time is None
    assert [r.duration_min for r in t.fixed.orderBy("order_id").collect()] == [20, 25, 120, None]
    lines = t.lines.collect()
    assert len(lines) == 6
    assert sum(r.exclusions is not None for r in lines) == 3
    assert sum(r.extras is not None for r in lines) == 3


def test_order_counts(t):
    assert orders.pizzas_ordered(t.lines).collect()[0][0] == 6
    assert orders.unique_orders(t.lines).collect()[0][0] == 4
    assert by_first(orders.deliveries_per_runner(t.records)) == {1: 2, 2: 1}
    assert by_first(orders.delivered_by_type(t.lines, t.records, t.names)) == {
        "Meatlovers": 3, "Vegetarian": 2}
    assert rows(orders.largest_delivered_order(t.lines, t.records)) == [(2, 3)]
    assert rows(orders.modification_counts(t.lines, t.records)) == [
        (11, "modified", 2), (11, "unmodified", 2), (12, "modified", 1)]
    assert [r[-1] for r in orders.fully_modified_count(t.lines, t.records).collect()] == [2]


def test_calendar_counts(t):
    assert by_first(orders.pizzas_by_hour(t.lines)) == {12: 3, 18: 2, 23: 1}
    assert by_first(orders.pizzas_by_weekday(t.lines)) == {0: 1, 1: 4, 6: 1}
    assert by_first(couriers.runner_signups_by_week(t.runners)) == {"01": 3, "02": 1}


def test_pickup_and_preparation_minutes(t):
    # Elapsed 10 min 40 s, 1 h 15 min and 15 min: minute fields 10, 15, 15.
    assert by_first(couriers.avg_pickup_minutes(t.lines, t.records)) == {1: 12.5, 2: 15.0}
    assert by_first(couriers.avg_pickup_minutes(t.lines, t.records, corrected=True)) == {
        1: 42.5, 2: 15.0}
    assert by_first(couriers.prep_time_by_order_size(t.lines, t.records)) == {1: 12.5, 3: 15.0}
    assert by_first(couriers.prep_time_by_order_size(t.lines, t.records, corrected=True)) == {
        1: 12.5, 3: 75.0}


def test_distances_durations_speeds_rates(t):
    assert by_first(couriers.avg_distance_per_customer(t.lines, t.records)) == {
        11: Decimal("11.88"), 12: Decimal("30.00")}
    assert by_first(couriers.avg_distance_per_customer(t.lines, t.records, corrected=True)) == {
        11: Decimal("11.25"), 12: Decimal("30.00")}
    assert couriers.delivery_duration_range(t.records).collect()[0][0] == 13
    assert couriers.delivery_duration_range(t.fixed).collect()[0][0] == 100
    assert by_first(couriers.avg_runner_speed(t.records)) == {
        1: Decimal("0.50"), 2: Decimal("2.50")}
    assert by_first(couriers.avg_runner_speed(t.fixed)) == {
        1: Decimal("0.50"), 2: Decimal("0.25")}
    assert by_first(couriers.runner_delivery_rate(t.records)) == {
        1: Decimal("0.00"), 2: Decimal("0.50")}
    assert by_first(couriers.runner_delivery_rate(t.records, corrected=True)) == {
        1: Decimal("100.00"), 2: Decimal("50.00")}


def test_ingredients(t):
    assert by_first(ingredients.standard_ingredients(t.recipes, t.names, t.toppings)) == {
        "Meatlovers": "Bacon, Cheese", "Vegetarian": "Cheese, Basil, Olives"}
    assert rows(ingredients.top_extras(t.lines, t.toppings)) == [("Bacon", 3)]
    assert rows(ingredients.top_exclusions(t.lines, t.toppings)) == [("Cheese", 2)]
    usage = ingredients.topping_usage_delivered(t.lines, t.records, t.recipes, t.toppings)
    assert {r.topping_name: r.times_used for r in usage.collect()} == {
        "Bacon": 5, "Cheese": 3, "Basil": 1, "Olives": 4}


def test_order_line_arrays_number_and_split(t):
    got = {(r[0], r[1]): (r[2], r[3]) for r in ingredients.order_line_arrays(t.lines).collect()}
    assert got[(2, 1)] == got[(2, 2)] == (["2"], ["1", "10"])
    assert got[(2, 3)] == (None, None)
    assert len(got) == 6


def test_order_line_labels(t):
    draft = ingredients.order_line_labels(t.lines, t.names).collect()
    assert ("3", "Vegetarian - Exclude ") in {(str(r[0]), r[1]) for r in draft}
    fixed = ingredients.order_line_labels_corrected(t.lines, t.names, t.toppings).collect()
    labels = {(r[0], r[1]) for r in fixed}
    assert (3, "Vegetarian - Exclude Basil") in labels
    assert (2, "Meatlovers - Exclude Cheese - Extra Bacon, Olives") in labels
    assert (1, "Meatlovers") in labels


def test_revenue(t):
    assert pricing.gross_revenue(t.lines, t.records, t.names).collect()[0][0] == 56
    # Meatlovers: 36 plus 3 characters of '110' on each of two lines.  Every
    # delivered Vegetarian line has null extras, so that type adds nothing.
    assert pricing.revenue_with_extras(t.lines, t.records, t.names).collect()[0][0] == 42
    assert pricing.revenue_with_extras(
        t.lines, t.records, t.names, corrected=True).collect()[0][0] == 60
    # Orders earn 12 - 3.00, 34 - 3.75 and 10 - 9.00.
    assert pricing.net_earnings(t.lines, t.records, t.names).collect()[0][0] == Decimal("40.25")


def test_order_line_ingredients(t):
    # Order 2's first two pizzas drop Cheese and add Bacon and Olives.
    expected = {
        (1, 1): ("Meatlovers", "Bacon, Cheese"),
        (2, 1): ("Meatlovers", "2xBacon, Olives"),
        (2, 2): ("Meatlovers", "2xBacon, Olives"),
        (2, 3): ("Vegetarian", "Basil, Cheese, Olives"),
        (3, 1): ("Vegetarian", "Cheese, Olives"),
        (4, 1): ("Meatlovers", "2xBacon, Cheese"),
    }
    got = ingredients.order_line_ingredients(t.lines, t.names, t.recipes, t.toppings)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == expected


def test_zero_duration_gives_no_speed(spark):
    records = cleaning.clean_runner_orders(spark.createDataFrame([
        (1, 5, "2021-01-03 18:10:40", "5km", "0 mins", None),
        (2, 6, "2021-01-03 18:10:40", "5km", "0 mins", None),
        (3, 6, "2021-01-03 19:10:40", "6km", "12 mins", None),
    ], RUNNER_ORDERS), corrected=True)
    assert by_first(couriers.avg_runner_speed(records)) == {5: None, 6: Decimal("0.50")}


def test_tied_top_extras_go_to_the_smaller_name(spark, t):
    lines = cleaning.clean_customer_orders(spark.createDataFrame([
        (1, 11, 1, None, "10", ts(1, 3, 18, 0)),
        (2, 11, 1, None, "1", ts(1, 3, 18, 0)),
        (3, 11, 1, "2", None, ts(1, 3, 18, 0)),
    ], CUSTOMER_ORDERS))
    assert rows(ingredients.top_extras(lines, t.toppings)) == [("Bacon", 1)]
    assert rows(ingredients.top_extras(lines, t.toppings, k=2)) == [("Bacon", 1), ("Olives", 1)]
    assert rows(ingredients.top_exclusions(lines, t.toppings)) == [("Cheese", 1)]


def test_empty_inputs(spark, t):
    lines = cleaning.clean_customer_orders(spark.createDataFrame([], CUSTOMER_ORDERS))
    records = cleaning.clean_runner_orders(spark.createDataFrame([], RUNNER_ORDERS))
    assert orders.pizzas_ordered(lines).collect()[0][0] == 0
    assert orders.delivered_by_type(lines, records, t.names).count() == 0
    assert couriers.avg_runner_speed(records).count() == 0
    assert ingredients.top_extras(lines, t.toppings).count() == 0
    assert ingredients.order_line_ingredients(lines, t.names, t.recipes, t.toppings).count() == 0
    # A sum over no delivered pizzas is null, as in SQL.
    assert pricing.gross_revenue(lines, records, t.names).collect()[0][0] is None
