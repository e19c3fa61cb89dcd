"""Stored tables: appends, replacements, the intake of a load and tables kept by streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from platewise.operators import intake, tables
from platewise.sources import schemas
from platewise.sources.store import append_to_table, read_current, replace_table, superseded_folders
from platewise.streaming import jobs as streams
from tests.compare import normalise

NOON = dt.datetime(2021, 1, 1, 12, 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def data_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_a_recipe_is_appended_exactly_as_given(spark, tmp_path):
    recipes = spark.createDataFrame([(1, "1, 2"), (2, "3,4")], schemas.PIZZA_RECIPES)
    new = spark.createDataFrame([(3, " 5,  99 "), (1, "1, 2")], schemas.PIZZA_RECIPES)  # made-up recipes
    stored = tables.append_pizza_recipes(recipes, new, str(tmp_path / "recipes"))
    assert rows(stored) == rows(recipes.unionAll(new))


def test_an_append_writes_only_its_rows_and_a_failed_one_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "names")
    base = spark.range(1000).selectExpr("id AS pizza_id", "string(id) AS pizza_name")
    replace_table(base, path)
    before = data_files(path)
    new = spark.createDataFrame([(7, "Made-up special")], schemas.PIZZA_NAMES)
    stored = append_to_table(new, path)
    assert len(data_files(path) - before) == 1 and before <= data_files(path)
    assert stored.count() == 1001
    with pytest.raises(Exception):
        append_to_table(new.selectExpr("pizza_id", "raise_error('made-up failure') AS pizza_name"), path)
    assert read_current(spark, path, schemas.PIZZA_NAMES).count() == 1001
    assert append_to_table(new.limit(0), path).count() == 1001
    assert superseded_folders(spark, path) == []
    replace_table(new, path)
    assert rows(read_current(spark, path, schemas.PIZZA_NAMES)) == rows(new)
    assert len(superseded_folders(spark, path)) == 3


def test_sound_and_quarantined_rows_are_the_load(spark, odd, tmp_path):
    t = {n: spark.read.schema(schemas.SCHEMAS[n]).parquet(f"{odd}/{n}.parquet") for n in schemas.SCHEMAS}
    location = str(tmp_path / "load")
    report = intake.take_in(t["customer_orders"], t["runner_orders"], t["runners"], t["pizza_names"],
                            t["pizza_toppings"], location)
    for table in (intake.LINES, intake.RECORDS):
        sound = intake.sound_rows(spark, location, table)
        held = intake.quarantined_rows(spark, location, table)
        assert held.where("size(reasons) = 0").isEmpty() and not held.isEmpty()
        assert normalise(sound.unionAll(held.drop("reasons")).collect()) == normalise(t[table].collect())
        assert report.where(f"source = '{table}'").count() == held.selectExpr("sum(size(reasons))").first()[0]


def test_each_reason_for_quarantine(spark, tmp_path):
    lines = spark.createDataFrame(
        [
            (1, 1, 1, "null", "1, 2", NOON),
            (1, 1, 9, "", "8,8", NOON),
            (1, 1, None, " 1 ,, ", "x", NOON),
            (2, 1, 1, None, None, NOON),
        ],
        schemas.CUSTOMER_ORDERS,
    )
    good = ("2021-01-01 12:10:00", "3 km", "9 min")
    records = spark.createDataFrame(
        [
            (1, 5, *good, None),
            (2, 6, "soon", "3 km", "0", ""),
            (3, None, None, None, None, "Customer Cancellation"),
        ],
        schemas.RUNNER_ORDERS,
    )
    runners = spark.createDataFrame([(5, None)], schemas.RUNNERS)
    names = spark.createDataFrame([(1, "Meatlovers")], schemas.PIZZA_NAMES)
    toppings = spark.createDataFrame([(1, "a"), (2, "b")], schemas.PIZZA_TOPPINGS)
    assert rows(intake.take_in(lines, records, runners, names, toppings, str(tmp_path / "load"))) == [
        ("customer_orders", 1, "unknown pizza"),
        ("customer_orders", 1, "unknown pizza"),
        ("customer_orders", 1, "unknown topping"),
        ("customer_orders", 1, "unknown topping"),
        ("runner_orders", 2, "incomplete trip"),
        ("runner_orders", 2, "unknown courier"),
        ("runner_orders", 3, "no order lines"),
    ]


def test_a_streamed_table_holds_one_row_per_order_and_drops_merged_changes(spark, tmp_path):
    folder, location = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(*made):
        spark.createDataFrame([(o, r, None, None, None, None) for o, r in made], schemas.RUNNER_ORDERS).coalesce(
            1).write.mode("append").parquet(f"{folder}/runner_orders.parquet")
        streams.run_clean_records(spark, folder, location)
        return sorted((r.order_id, r.runner_id) for r in streams.read_clean_records(spark, location).collect())

    assert arrive((1, 10), (2, 20), (1, 11)) == [(1, 11), (2, 20)]
    assert arrive((2, 21), (3, 30)) == [(1, 11), (2, 21), (3, 30)]
    assert data_files(f"{location}/changes") == set()
    streams.run_clean_records(spark, folder, location)
    assert streams.read_clean_records(spark, location).count() == 3


def test_revenue_is_the_same_whichever_side_arrives_first(spark, tmp_path):
    folder, location = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([(1, "Meatlovers")], schemas.PIZZA_NAMES).write.parquet(f"{folder}/pizza_names.parquet")

    def arrive(lines=(), records=()):
        for table, made, schema in (
            ("customer_orders", [(o, 1, 1, None, None, NOON) for o in lines], schemas.CUSTOMER_ORDERS),
            ("runner_orders", [(o, 1, None, None, None, c) for o, c in records], schemas.RUNNER_ORDERS),
        ):
            spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        streams.run_delivered_revenue_by_day(spark, folder, location)
        return [(r.delivered_pizzas, r.revenue) for r in streams.read_delivered_revenue_by_day(spark, location).collect()]

    assert arrive(lines=[1, 1, 2]) == []
    assert arrive(records=[(1, None), (3, None)]) == [(2, 24)]
    assert arrive(lines=[1, 3, 4], records=[(2, "Customer Cancellation")]) == [(4, 48)]
    assert arrive(lines=[2]) == [(4, 48)]
    assert arrive(records=[(4, "")]) == [(5, 60)]
