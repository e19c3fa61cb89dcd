"""Topping forecasts and rating drivers on orders and ratings made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from platewise.operators import planning

CUTOFF = dt.date(2021, 12, 1)
LINES = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
RECORDS = "order_id bigint, runner_id bigint, pickup_time string, distance_km decimal(12,3), duration_min bigint, cancellation string"
RATINGS = "order_id bigint, rating int"


def forecast(spark, pizzas_on):
    """Forecasts after days with the given numbers of pizzas, all delivered, keyed by day and topping."""
    lines, order = [], 0
    for day, pizzas in pizzas_on.items():
        for _ in range(pizzas):
            order += 1
            lines.append((order, 1, 1, None, "2, 2", dt.datetime.combine(day, dt.time(23, 59, 59))))
    records = [(order, 1, None, None, None, None) for order, *_ in lines]
    got = planning.topping_demand_forecast(
        spark.createDataFrame(lines, LINES),
        spark.createDataFrame(records, RECORDS),
        spark.createDataFrame([(1, "1")], "pizza_id bigint, toppings string"),
        spark.createDataFrame([(1, "Cheese"), (2, "Bacon"), (3, "Unused")], "topping_id bigint, topping_name string"),
    ).collect()
    assert len(got) == 28 * 3
    return {(r.forecast_date, r.topping_id): r.expected_uses for r in got}


def day(n):
    return CUTOFF + dt.timedelta(days=n)


def test_steady_weekdays_are_forecast_as_they_were(spark):
    busy = {day(-n): 9 if day(-n).weekday() == 4 else 2 for n in range(1, 29)}
    got = forecast(spark, busy)
    for n in range(28):
        pizzas = 9 if day(n).weekday() == 4 else 2
        assert got[day(n), 1] == pytest.approx(pizzas)
        assert got[day(n), 2] == pytest.approx(2 * pizzas)
        assert got[day(n), 3] == 0


def test_later_orders_change_nothing(spark):
    pick = random.Random(7)
    past = {day(-n): pick.randrange(8) for n in range(1, 40)}
    assert forecast(spark, past) == forecast(spark, {**past, day(0): 50, day(12): 3})


def test_chance_differences_stay_close_to_the_mean(spark):
    pick = np.random.default_rng(8)
    past = {day(-n): int(pick.poisson(20)) for n in range(1, 22)}
    got, mean = forecast(spark, past), sum(past.values()) / 21
    future = pick.poisson(20, 28)
    errors = sum((got[day(n), 1] - future[n]) ** 2 for n in range(28))
    assert errors <= 1.25 * sum((mean - future[n]) ** 2 for n in range(28))


@pytest.mark.parametrize("past, expected", [({}, 0), ({day(3): 4}, 0), ({day(-1): 3}, 3), ({day(-4): 3, day(-1): 1}, 1)])
def test_short_histories_give_the_mean(spark, past, expected):
    got = forecast(spark, past)
    assert {got[day(n), 1] for n in range(28)} == {expected}


def drivers(spark, observed):
    """``observed`` holds a rating, seconds of waiting, kilometres, minutes and pizzas per order."""
    ordered = dt.datetime(2021, 5, 1, 12)
    lines, records, ratings = [], [], []
    for order, (rating, wait, distance, minutes, pizzas) in enumerate(observed):
        lines += [(order, 1, 1, None, None, ordered + dt.timedelta(minutes=i)) for i in range(pizzas)]
        records.append((order, 1, str(ordered + dt.timedelta(seconds=wait)), Decimal(distance) / 1000, minutes, None))
        ratings += [(order, rating)] * (order % 2 + 1)
    n = len(observed)  # none of the orders below counts
    records += [(n, 1, "2021-05-01 13:00:00", Decimal(1), 9, "Customer Cancellation"), (n + 1, 1, "soon", Decimal(1), 9, None)]
    lines += [(n + i, 1, 1, None, None, ordered) for i in range(3)]
    ratings += [(n, 1), (n + 1, 1), (n + 2, 1), (0, None), (None, 3)]
    got = planning.rating_drivers(
        spark.createDataFrame(ratings, RATINGS), spark.createDataFrame(records, RECORDS), spark.createDataFrame(lines, LINES)
    ).collect()
    assert [r.factor for r in got] == ["constant", "wait_minutes", "distance_km", "duration_min", "num_pizzas"]
    assert {r.observations for r in got} == {n}
    return [r.coefficient for r in got], [r.std_error for r in got]


def made_up(n, seed=9):
    pick = random.Random(seed)
    return [
        (pick.randint(1, 5), pick.randrange(100, 9000), pick.randrange(500, 30000), pick.randrange(5, 90), pick.randint(1, 6))
        for _ in range(n)
    ]


def test_fit_matches_a_numeric_solver(spark):
    observed = made_up(200)
    coefficients, errors = drivers(spark, observed)
    y = np.array([o[0] for o in observed], float)
    x = np.array([(1, wait / 60, distance / 1000, minutes, pizzas) for _, wait, distance, minutes, pizzas in observed])
    best, unexplained, *_ = np.linalg.lstsq(x, y)
    assert coefficients == pytest.approx(best.tolist())
    expected = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * unexplained[0] / (200 - 5))
    assert errors == pytest.approx(expected.tolist())


def test_five_ratings_are_met_exactly_without_an_error(spark):
    coefficients, errors = drivers(spark, made_up(5))
    assert None not in coefficients
    assert errors == [None] * 5


@pytest.mark.parametrize("observed", [[], made_up(4), [(r, w, d, 2 * p, p) for r, w, d, _, p in made_up(50)]])
def test_without_a_single_best_fit_there_are_no_figures(spark, observed):
    assert drivers(spark, observed) == ([None] * 5, [None] * 5)
