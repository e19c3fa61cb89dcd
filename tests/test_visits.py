"""Baskets, retention and streaks on sales made up for the test, some of them of one hot customer."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from platewise.operators import visits
from platewise.sources.schemas import MEMBERS, MENU, RESTAURANT_SALES

DAY = dt.date(2021, 1, 1)


def sales(spark, made):
    return spark.createDataFrame(made, RESTAURANT_SALES).repartition(8)


def test_pairs_match_brute_force_with_one_very_large_basket(spark):
    pick = random.Random(4)
    menu = [(i, f"item {i % 290:03d}", Decimal(1)) for i in range(300)]
    made = [("A", DAY, i) for i in range(300)] * 3
    made += [(pick.choice("BCD"), DAY + dt.timedelta(days=pick.randrange(50)), pick.randrange(6)) for _ in range(400)]
    made += [(None, DAY, 1), (None, DAY, 2), ("E", DAY, None), ("E", DAY, 999)]
    baskets = defaultdict(set)
    for customer, day, item in made:
        if customer and item is not None and item < 300:
            baskets[customer, day].add(menu[item][1])
    alone = Counter(item for basket in baskets.values() for item in basket)
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    got = visits.items_bought_together(sales(spark, made), spark.createDataFrame(menu, MENU)).collect()
    assert {(r.item_a, r.item_b): r.visits_together for r in got} == together
    for r in got:
        chance = alone[r.item_a] * alone[r.item_b] / len(baskets)
        assert abs(r.lift - r.visits_together / chance) < 1e-9 * r.lift


def test_retention_counts_silent_members_and_boundary_days(spark):
    members = [("A", dt.date(2021, 1, 31)), ("B", dt.date(2021, 1, 1)), ("C", dt.date(2021, 1, 5)), ("D", None)]
    made = [
        ("A", dt.date(2021, 1, 30), 1),  # before joining
        ("A", dt.date(2021, 2, 1), None),
        ("A", dt.date(2021, 2, 28), 1),
        ("B", dt.date(2021, 1, 1), 1),  # on the day of joining
        ("B", dt.date(2022, 1, 1), 1),
        ("b", dt.date(2021, 3, 1), 1),  # another customer
        ("D", dt.date(2021, 3, 1), 1),
        (None, dt.date(2021, 3, 1), 1),
    ]
    got = visits.member_retention(sales(spark, made), spark.createDataFrame(members, MEMBERS)).orderBy("month_number")
    share, cohort = Decimal("33.33"), dt.date(2021, 1, 1)
    assert [tuple(r) for r in got.collect()] == [(cohort, n, 3, 1, share) for n in (0, 1, 12)]


def test_streaks_match_brute_force_for_a_hot_customer_and_rare_ones(spark):
    pick = random.Random(5)
    made = [("A", DAY + dt.timedelta(days=pick.randrange(700)), 1) for _ in range(3000)]
    made += [(f"C{pick.randrange(40)}", DAY + dt.timedelta(days=pick.randrange(120)), None) for _ in range(400)]
    weeks = defaultdict(set)
    for customer, day, _ in made:
        weeks[customer].add(day - dt.timedelta(days=day.weekday()))
    week, expected = dt.timedelta(days=7), {}
    for customer, visited in weeks.items():
        runs = []
        for first in visited:
            if first - week not in visited:
                n = 1
                while first + n * week in visited:
                    n += 1
                runs.append((n, first))
        expected[customer] = max(runs)
    got = visits.weekly_visit_streaks(sales(spark, [*made, (None, DAY, 1)])).collect()
    assert {r.customer_id: (r.weeks, r.first_week) for r in got} == expected
