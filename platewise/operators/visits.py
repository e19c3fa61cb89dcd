"""What customers buy together, how long members stay, and who comes every week.

Inputs are those of :mod:`platewise.operators.loyalty`.  One customer may hold a large
share of all till lines, so lines are reduced by a partial aggregation before anything
is ordered or joined by customer: to the set of items of a visit, the last purchase of a
month, or the weeks with a visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numeric import from_units, round_half_away


def items_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu items bought on one visit, and their lift over chance.

    A visit is a customer's purchases of one day.  Equal baskets are counted first, and
    only distinct baskets are turned into pairs.  An item paired with itself counts the
    visits that bought it.  Pairs are generated item by item, so that a basket
    with thousands of items never stands in memory as one list of pairs.
    """
    named = sales.where(F.col("customer_id").isNotNull()).join(menu, "product_id")
    visits = named.groupBy("customer_id", "order_date").agg(F.collect_set("product_name").alias("items"))
    baskets = visits.groupBy(F.array_sort("items").alias("items")).agg(F.count("*").alias("visits"))
    all_visits = baskets.select(F.sum("visits")).scalar()
    rest = F.slice("items", F.col("place") + 1, F.size("items"))
    pairs = (
        baskets.select("visits", "items", F.posexplode("items").alias("place", "item_a"))
        .select("visits", "item_a", F.explode(rest).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("visits").alias("visits"))
    )
    alone = F.when(F.col("item_a") == F.col("item_b"), F.col("visits"))
    with_totals = pairs.withColumn("with_a", F.max(alone).over(Window.partitionBy("item_a"))).withColumn(
        "with_b", F.max(alone).over(Window.partitionBy("item_b"))
    )
    lift = F.col("visits").cast("double") * all_visits / (F.col("with_a").cast("double") * F.col("with_b"))
    return with_totals.where("item_a <> item_b").select(
        "item_a", "item_b", F.col("visits").alias("visits_together"), lift.alias("lift")
    )


def _months(day: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day)


def member_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """The share of the members who joined in a month that buy in each later month.

    A member is active in a month if the month's last purchase is not before the day
    of joining.  So one row per customer and month meets the members, not every sale.
    """
    joined = members.where(F.col("join_date").isNotNull()).withColumn(
        "cohort_month", F.trunc("join_date", "month")
    )
    cohorts = joined.groupBy("cohort_month").agg(F.count("*").alias("cohort_members"))
    months = sales.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.max("order_date").alias("last_purchase")
    )
    number = _months(F.col("month")) - _months(F.col("cohort_month"))
    active = (
        months.join(joined, "customer_id")
        .where("last_purchase >= join_date")
        .groupBy("cohort_month", number.alias("month_number"))
        .agg(F.count("*").alias("active_members"))
    )
    percent = from_units(round_half_away(F.col("active_members") * 10_000, F.col("cohort_members")), 2, 5)
    return active.join(cohorts, "cohort_month").select(
        "cohort_month", "month_number", "cohort_members", "active_members", percent.alias("retained_percent")
    )


def weekly_visit_streaks(sales: DataFrame) -> DataFrame:
    """Each customer's longest unbroken run of weeks with a visit; of equal runs the latest.

    Weeks run from Monday to Sunday.  In a run, a week and its number among the
    customer's weeks grow in step, so going back by that number gives every week of a
    run the same day.
    """
    monday = F.date_sub("order_date", F.weekday("order_date"))
    weeks = sales.where(F.col("customer_id").isNotNull()).select("customer_id", monday.alias("week")).distinct()
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = (
        weeks.withColumn("number", number)
        .groupBy("customer_id", F.date_sub("week", F.col("number") * 7).alias("run"))
        .agg(F.count("*").alias("weeks"), F.min("week").alias("first_week"))
    )
    longest = runs.groupBy("customer_id").agg(F.max(F.struct("weeks", "first_week")).alias("longest"))
    return longest.select("customer_id", "longest.*")
