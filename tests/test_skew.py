"""Hot keys: expanding large counts, and an order or a customer holding a third of all rows.

The rows are made up for the test.  A brute-force expansion in Python gives the
expected result of :func:`platewise.operators.skew.number_units`; a tiny chunk size
sends most counts down the chunked path.  Hot orders and customers are checked
against results computed in Python, and a hot order's join with the dispatch
records against the plan adaptive execution chose.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from platewise.operators import cleaning, ingredients
from platewise.operators.skew import number_units
from platewise.sources.schemas import CUSTOMER_ORDERS


def test_number_units_matches_brute_force(spark):
    counted = [("a", 1, 0), ("b", 7, 3), ("c", 3, 0), ("d", 12, 100), ("e", 4, 4), ("f", 9, 0)]
    df = spark.createDataFrame(counted, "key string, n long, start long")
    got = sorted(tuple(r) for r in number_units(df, "n", "start", "unit", chunk=4).collect())
    expected = sorted((k, s + i) for k, n, s in counted for i in range(1, n + 1))
    assert got == expected


def test_number_units_small_counts_stay_in_place(spark):
    df = spark.createDataFrame([("x", 2, 5)], "key string, n long, start long")
    assert sorted(r.unit for r in number_units(df, "n", "start", "unit").collect()) == [6, 7]


def test_hot_order_is_numbered_completely(spark):
    when = dt.datetime(2021, 3, 1, 12, 0)
    hot = [(1, 7, 1 + i % 3, None if i % 5 else "2", "1" if i % 4 == 0 else "", when)
           for i in range(9000)]
    rest = [(o, 8, 2, "null", None, when) for o in range(2, 6002) for _ in range(3)]
    lines = cleaning.clean_customer_orders(
        spark.createDataFrame(hot + rest, CUSTOMER_ORDERS).repartition(8))
    numbered = ingredients.order_line_arrays(lines)
    per_order = numbered.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.countDistinct("pizza_number_in_order").alias("distinct_numbers"),
        F.min("pizza_number_in_order").alias("lo"),
        F.max("pizza_number_in_order").alias("hi"),
    )
    hot_row = per_order.where("order_id = 1").collect()[0]
    assert (hot_row.n, hot_row.distinct_numbers, hot_row.lo, hot_row.hi) == (9000, 9000, 1, 9000)
    assert per_order.where("n != 3 AND order_id != 1").count() == 0
    # Pizza ids 1, 2, 3 hold 3000 lines each and number in that order; within
    # each, the 600 lines that exclude '2' come before those with no exclusions.
    excluding = {r.pizza_number_in_order for r in numbered.where(
        "order_id = 1 AND exclusions IS NOT NULL").select("pizza_number_in_order").collect()}
    assert excluding == {b + i for b in (0, 3000, 6000) for i in range(1, 601)}


def _hot_sales(spark):
    """Customer 'H' holds a third of the sales, 5000 of them identical on one day."""
    from platewise.sources.schemas import MEMBERS, MENU, RESTAURANT_SALES

    day = dt.date(2021, 1, 1)
    hot = [("H", day, 1)] * 5000 + [("H", day + dt.timedelta(days=d), 1 + d % 3)
                                     for d in range(1, 2000)]
    rest = [(f"C{i % 700}", day + dt.timedelta(days=i % 40), 1 + i % 3) for i in range(13000)]
    guests = [(None, day, 2)] * 30
    sales = spark.createDataFrame(hot + rest + guests, RESTAURANT_SALES).repartition(8)
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal(10)), (2, "curry", Decimal(15)), (3, "ramen", Decimal(12))], MENU)
    members = spark.createDataFrame(
        [("H", day), ("C1", day + dt.timedelta(days=10)), ("C2", None)], MEMBERS)
    return sales, menu, members, hot + rest + guests


def test_hot_customer_sales_listed_completely(spark):
    from platewise.operators import loyalty

    sales, menu, members, rows = _hot_sales(spark)
    names = {1: "sushi", 2: "curry", 3: "ramen"}
    joined = {"H": dt.date(2021, 1, 1), "C1": dt.date(2021, 1, 11)}
    got = sorted(
        (tuple(r) for r in loyalty.sales_with_membership(sales, menu, members, corrected=True)
         .select("customer_id", "order_date", "product_name", "member").collect()),
        key=str,
    )
    expected = sorted(
        ((c, d, names[p], "Y" if c in joined and joined[c] <= d else "N") for c, d, p in rows),
        key=str,
    )
    assert got == expected


def test_hot_customer_first_member_day(spark):
    from platewise.operators import loyalty

    sales, menu, members, rows = _hot_sales(spark)
    got = sorted(tuple(r) for r in loyalty.first_member_items(sales, menu, members).collect())
    names = {1: "sushi", 2: "curry", 3: "ramen"}
    expected = []
    for member, join in (("H", dt.date(2021, 1, 1)), ("C1", dt.date(2021, 1, 11))):
        first = min(d for c, d, _ in rows if c == member and d >= join)
        expected += [(c, names[p]) for c, d, p in rows if c == member and d == first]
    assert got == sorted(expected)
    assert sum(1 for c, _ in got if c == "H") == 5000


def test_hot_customer_ranks(spark):
    from platewise.operators import loyalty

    sales, menu, members, rows = _hot_sales(spark)
    ranked = loyalty.member_purchase_ranking(sales, menu, members, corrected=True)
    h = ranked.where("customer_id = 'H'").groupBy("order_date").agg(
        F.min("ranking").alias("lo"), F.max("ranking").alias("hi"), F.count("*").alias("n"))
    by_day = {r.order_date: (r.lo, r.hi, r.n) for r in h.collect()}
    # The 5000 rows of the join day share rank 1; each later day adds one sale.
    assert by_day[dt.date(2021, 1, 1)] == (1, 1, 5000)
    assert by_day[dt.date(2021, 1, 2)] == (5001, 5001, 1)
    assert by_day[dt.date(2021, 1, 1) + dt.timedelta(days=1999)] == (6999, 6999, 1)
    assert ranked.count() == len(rows)


def test_hot_order_join_is_split(spark, tmp_path):
    """With broadcasts off, the line-to-record join of a hot order is split by AQE."""
    from contextlib import contextmanager

    from platewise.operators import orders
    from platewise.sources.schemas import RUNNER_ORDERS

    @contextmanager
    def settings(**conf):
        old = {k: spark.conf.get(k, None) for k in conf}
        for k, v in conf.items():
            spark.conf.set(k, v)
        try:
            yield
        finally:
            for k, v in old.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)

    # Made-up lines: order 1 holds a third of them; the customer ids keep the
    # hot rows from compressing away in the shuffle.
    when = dt.datetime(2021, 1, 1, 12)
    spark.range(300000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).cast("long").alias("order_id"),
        ((F.col("id") * 7919) % 1000003).cast("long").alias("customer_id"),
        (1 + F.col("id") % 2).cast("long").alias("pizza_id"),
        F.lit(None).cast("string").alias("exclusions"),
        F.lit(None).cast("string").alias("extras"),
        F.lit(when).alias("order_time"),
    ).write.parquet(str(tmp_path / "lines"))
    spark.range(300000).select(
        F.col("id").cast("long").alias("order_id"), F.lit(1).cast("long").alias("runner_id"),
        F.lit("2021-01-01 12:30:00").alias("pickup_time"), F.lit("10km").alias("distance"),
        F.lit("20 mins").alias("duration"),
        F.when(F.col("id") % 2 == 0, F.lit("Customer Cancellation")).alias("cancellation"),
    ).write.parquet(str(tmp_path / "records"))
    with settings(**{
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }):
        lines = cleaning.clean_customer_orders(
            spark.read.schema(CUSTOMER_ORDERS).parquet(str(tmp_path / "lines")))
        records = cleaning.clean_runner_orders(
            spark.read.schema(RUNNER_ORDERS).parquet(str(tmp_path / "records")))
        names = spark.createDataFrame([(1, "A"), (2, "B")], "pizza_id long, pizza_name string")
        result = orders.delivered_by_type(lines, records, names)
        got = {r.pizza_name: r.pizzas for r in result.collect()}
        plan = result._jdf.queryExecution().executedPlan().toString()
    # Order ids: every third line is order 1 (delivered, odd id); the rest keep
    # their own id, delivered when odd.
    expected = {"A": 0, "B": 0}
    for i in range(300000):
        order = 1 if i % 3 == 0 else i
        if order % 2 == 1:
            expected["A" if i % 2 == 0 else "B"] += 1
    assert got == expected
    assert "SortMergeJoin(skew=true)" in plan


def test_many_hot_counts_spread_over_tasks(spark):
    # Made-up counts: 40 distinct hot rows, all starting at 0, two chunks each.
    df = spark.createDataFrame([(f"k{i}", 5000, 0) for i in range(40)],
                               "key string, n long, start long")
    units = number_units(df, "n", "start", "unit")
    assert units.count() == 40 * 5000
    used = units.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used >= 6


def test_hot_order_ingredients_are_complete(spark):
    from platewise.sources.schemas import PIZZA_NAMES, PIZZA_RECIPES, PIZZA_TOPPINGS

    when = dt.datetime(2021, 3, 1, 12, 0)
    # Made-up lines: order 1 holds 6000 doubled-bacon pizzas and 3000 without cheese.
    hot = [(1, 7, 1, None, "1", when)] * 6000 + [(1, 7, 1, "2", None, when)] * 3000
    rest = [(o, 8, 2, None, None, when) for o in range(2, 3002)]
    lines = cleaning.clean_customer_orders(
        spark.createDataFrame(hot + rest, CUSTOMER_ORDERS).repartition(8))
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], PIZZA_NAMES)
    recipes = spark.createDataFrame([(1, "1, 2"), (2, "2, 3")], PIZZA_RECIPES)
    toppings = spark.createDataFrame([(1, "Bacon"), (2, "Cheese"), (3, "Basil")], PIZZA_TOPPINGS)
    result = ingredients.order_line_ingredients(lines, names, recipes, toppings)
    texts = {(r.order_id, r.ingredients): r.n for r in result.groupBy("order_id", "ingredients")
             .agg(F.count("*").alias("n")).collect()}
    assert texts[(1, "2xBacon, Cheese")] == 6000
    assert texts[(1, "Bacon")] == 3000
    assert sum(n for (o, _), n in texts.items() if o != 1) == 3000
    numbers = result.where("order_id = 1").agg(
        F.countDistinct("pizza_number_in_order"), F.min("pizza_number_in_order"),
        F.max("pizza_number_in_order")).collect()[0]
    assert tuple(numbers) == (9000, 1, 9000)
    # Null exclusions sort last, so the 3000 lines excluding cheese come first.
    first = {r.ingredients for r in result.where(
        "order_id = 1 AND pizza_number_in_order <= 3000").select("ingredients").collect()}
    assert first == {"Bacon"}


def test_lines_without_changes_are_labelled_where_they_are(spark):
    """Nine of ten lines have no change lists: no task may get them all."""
    made = spark.range(0, 4000, 1, 8).selectExpr("id order_id", "id % 2 pizza_id", "IF(id % 10 = 0, '1, 9', NULL) exclusions", "IF(id = 7, '2,1,2', NULL) extras")
    names = spark.createDataFrame([(0, "Plain"), (1, "Hot")], "pizza_id long, pizza_name string")
    toppings = spark.createDataFrame([(1, "Bacon"), (2, "Rice")], "topping_id long, topping_name string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        labelled = ingredients.order_line_labels_corrected(made, names, toppings)
        rows = labelled.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {i: ("Plain", "Hot")[i % 2] + (" - Exclude Bacon" if i % 10 == 0 else "") for i in range(4000)}
    expected[7] = "Hot - Extra Bacon, Rice, Rice"
    assert {r.order_id: r.order_item for r in rows} == expected and len(rows) == 4000
    assert max(Counter(r.task for r in rows).values()) <= 500
