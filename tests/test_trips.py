"""Trips under way, shifts and waits against brute force, on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from platewise.operators import cleaning, trips
from platewise.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS

START = dt.datetime(2021, 12, 30, 18, 0)
MINUTE = dt.timedelta(minutes=1)


def records(spark, made):
    """Dispatch records given as (runner_id, pickup, minutes), the distance always 1.5 km."""
    raw = [
        (i, runner, pickup if pickup is None else str(pickup), "1.5km", None if m is None else f"{m} min", None)
        for i, (runner, pickup, m) in enumerate(made)
    ]
    return cleaning.clean_runner_orders(spark.createDataFrame(raw, RUNNER_ORDERS), corrected=True)


def made_up_trips(n, seed):
    """Trips over three days; a third of them belong to courier 1."""
    pick = random.Random(seed)
    return [
        (1 if i % 3 == 0 else pick.choice([2, 3, 4, None]),
         START + pick.randrange(3 * 24 * 12) * 5 * MINUTE,
         pick.choice([0, 5, 10, 45, 700, 3000, None]))
        for i in range(n)
    ]


def test_peaks_match_a_count_at_every_minute(spark):
    made = made_up_trips(300, seed=1)
    under_way = Counter()
    for _, pickup, minutes in made:
        for m in range(minutes or 0):
            under_way[pickup + m * MINUTE] += 1
    expected = {}
    for moment in sorted(under_way):
        day = moment.date()
        if under_way[moment] > expected.get(day, (0,))[0]:
            expected[day] = (under_way[moment], moment)
    got = {r.trip_date: (r.peak_trips, r.peak_time) for r in trips.peak_trips_by_day(records(spark, made)).collect()}
    assert got == expected
    assert len(got) > 4, "trips should run past several midnights"


def test_a_trip_that_ends_at_midnight_is_not_under_way_on_the_next_day(spark):
    made = [(1, dt.datetime(2021, 1, 1, 23, 30), 30), (1, dt.datetime(2021, 1, 2, 0, 0), 5)]
    got = [tuple(r) for r in trips.peak_trips_by_day(records(spark, made)).orderBy("trip_date").collect()]
    assert got == [
        (dt.date(2021, 1, 1), 1, dt.datetime(2021, 1, 1, 23, 30)),
        (dt.date(2021, 1, 2), 1, dt.datetime(2021, 1, 2, 0, 0)),
    ]


def test_shifts_match_a_walk_through_each_couriers_pickups(spark):
    made = made_up_trips(200, seed=2)
    by_courier = defaultdict(list)
    for runner, pickup, minutes in made:
        if runner is not None:
            by_courier[runner].append((pickup, pickup + (minutes or 0) * MINUTE))
    expected = []
    for runner, work in by_courier.items():
        last = None
        for pickup, back in sorted(work):
            if last is None or pickup - last > 30 * MINUTE:
                expected.append([runner, pickup, back, 0])
            expected[-1][2] = max(expected[-1][2], back)
            expected[-1][3] += 1
            last = pickup
    got = [tuple(r) for r in trips.courier_shifts(records(spark, made), gap_minutes=30).collect()]
    assert sorted(got) == sorted((*shift, Decimal("1.5") * shift[3]) for shift in expected)


def test_a_pause_of_exactly_the_gap_stays_in_the_shift_over_midnight(spark):
    evening = dt.datetime(2020, 12, 31, 22, 0)
    made = [(7, evening, None), (7, evening + 180 * MINUTE, 5), (7, evening + 361 * MINUTE, 5)]
    shifts = trips.courier_shifts(records(spark, made)).orderBy("shift_start").collect()
    assert [(s.shift_start, s.deliveries) for s in shifts] == [(evening, 2), (evening + 361 * MINUTE, 1)]


def test_wait_percentiles_keep_their_error_bound(spark):
    pick = random.Random(3)
    waits = {1: [int(pick.expovariate(0.01)) for _ in range(30_000)], 2: [4], None: [1, 2, 3]}
    flat = [(runner, wait) for runner, some in waits.items() for wait in some]
    lines = [(i, 1, 1, None, None, START) for i in range(len(flat)) for _ in range(1 + i % 2)]
    made = [(runner, START + wait * MINUTE, 5) for runner, wait in flat]
    got = trips.pickup_wait_percentiles(
        cleaning.clean_customer_orders(spark.createDataFrame(lines, CUSTOMER_ORDERS).repartition(8)),
        records(spark, made).repartition(8),
    ).collect()
    assert {r.runner_id: r.waits for r in got} == {runner: len(some) for runner, some in waits.items()}
    for row in got:
        some = waits[row.runner_id]
        for share, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes), (0.99, row.p99_minutes)):
            assert sum(w < value for w in some) <= (share + 0.005) * len(some)
            assert sum(w <= value for w in some) >= (share - 0.005) * len(some)
        assert min(some) <= row.p50_minutes <= row.p90_minutes <= row.p99_minutes <= max(some)
