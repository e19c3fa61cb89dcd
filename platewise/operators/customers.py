"""The restaurant's month-end totals, customer scores and what joining changes.

Inputs are those of :mod:`platewise.operators.loyalty`.  One customer may hold a large
share of all till lines, so lines are first added up per customer and day, where
partial aggregation keeps every customer small, and only then joined or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.numeric import rounded_mean, scaled_units
from platewise.operators.loyalty import priced_sales
from platewise.operators.skew import spread_partitions

MONEY = "decimal(22,2)"

# Slices per factor e of a value. Two values in one slice differ by less than 0.2%,
# so a slice holds few different sums, and all slices together stay below 100,000.
_SLICES = 512


def _firsts(traits: list[str]) -> list[Column]:
    """Per grouping id of a cube over three ``traits``, whether a row is its customer's first in the group.

    In three orders of a customer's rows, every choice of traits leads once, so a change
    from the row before begins a group.  The rows must differ in the traits.
    """
    firsts = {0: F.lit(True)}
    for k in range(3):
        order = [*traits[k:], *traits[:k]]
        rows = Window.partitionBy("customer_id").orderBy(*order)
        for kept in range(3):
            group = F.struct(F.lit(True), *order[:kept])
            total_over = sum(4 >> traits.index(t) for t in order[kept:])
            firsts.setdefault(total_over, ~group.eqNullSafe(F.lag(group).over(rows)))
    return [firsts[i] for i in range(8)]


def monthly_sales_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items, revenue and buyers per month, menu item and membership, with all subtotals.

    A null in one of the three columns marks a total over it.  Membership is that of
    the day of the sale.  A customer meets their join date once per day and item.
    Buyers are counted at each customer's first row of a group, so no task holds
    the customers of all groups.
    """
    daily = priced_sales(sales, menu).groupBy("customer_id", "order_date", "product_name").agg(
        F.count("*").alias("items"), F.sum("price").alias("revenue")
    )
    joined = daily.join(members.select("customer_id", "join_date"), "customer_id", "left")
    traits = ["sales_month", "product_name", "member"]
    detail = joined.select(
        "customer_id",
        F.trunc("order_date", "month").alias("sales_month"),
        "product_name",
        F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N").alias("member"),
        "items",
        "revenue",
    )
    # A stated number of partitions is kept, so tasks stay small where adaptive execution would merge them.
    detail = detail.repartition(spread_partitions(sales), "customer_id")
    monthly = detail.groupBy("customer_id", *traits).agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue")
    )
    known = F.col("customer_id").isNotNull()
    marked = monthly.select(*traits, "items", "revenue", *((known & f).alias(f"first_{i}") for i, f in enumerate(_firsts(traits))))
    buyers = F.array(*(F.count_if(F.col(f"first_{i}")) for i in range(8)))
    return marked.cube(*traits).agg(
        F.sum("items").alias("items_sold"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.get(buyers, F.grouping_id().cast("int")).alias("buyers"),
    )


def _score_starts(values: DataFrame, scores: int) -> DataFrame:
    """Per ``measure``, the smallest ``value`` that earns each score, as ``starts``.

    A value earns ``1 + floor(scores * lower / n)``, where ``lower`` of the ``n`` rows are
    smaller.  Equal values are counted first.  Then slices of neighbouring values are
    added up in order, and last the values within each slice, so no task sorts them all.
    """
    size = F.log1p(F.abs(F.col("value")).cast("double"))
    counted = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn(
        "slice", (F.signum("value") * F.floor(size * _SLICES)).cast("long")
    )
    before = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = counted.groupBy("measure", "slice").agg(F.sum("n").alias("in_slice")).select(
        "measure",
        "slice",
        before("in_slice", Window.partitionBy("measure").orderBy("slice")).alias("below"),
        F.sum("in_slice").over(Window.partitionBy("measure")).alias("all"),
    )
    lower = F.col("below") + before("n", Window.partitionBy("measure", "slice").orderBy("value"))
    score = 1 + F.floor(scores * lower / F.col("all"))
    scored = counted.join(slices, ["measure", "slice"]).select("measure", "value", score.cast("int").alias("score"))
    starts = scored.groupBy("measure", "score").agg(F.min("value").alias("start"))
    return starts.groupBy("measure").agg(F.collect_list(F.struct("score", "start")).alias("starts"))


def customer_rfm_scores(sales: DataFrame, menu: DataFrame, scores: int = 5) -> DataFrame:
    """Every customer's recency, frequency and spend, each scored against all customers.

    Scores run from 1 to ``scores``, the best.  Customers with equal values share a score.
    """
    daily = (
        priced_sales(sales, menu)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"))
    )
    customers = daily.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"),
        F.count("*").alias("visit_days"),
        F.sum("spent").cast(MONEY).alias("total_spent"),
    )
    measures = {
        "recency_score": F.unix_date("last_visit").cast(MONEY),
        "frequency_score": F.col("visit_days").cast(MONEY),
        "spend_score": F.col("total_spent"),
    }
    values = F.array(*(F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()))
    starts = _score_starts(customers.select(F.inline(values)), scores)

    def starts_of(measure: str) -> Column:
        return starts.where(F.col("measure") == measure).select("starts").scalar()

    def score(measure: str, value: Column) -> Column:
        earned = F.transform(measure, lambda s: F.when(s["start"] <= value, s["score"]))
        return F.array_max(earned).alias(measure)

    return customers.withColumns({m: starts_of(m) for m in measures}).select(
        "customer_id", "last_visit", "visit_days", "total_spent", *(score(m, v) for m, v in measures.items())
    )


def spend_around_joining(sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 30) -> DataFrame:
    """Members' spend in periods of ``days`` days counted from each one's own day of joining.

    Period 0 begins on that day.  A member counts in the periods that lie wholly within
    the days of the till history, whether or not they bought anything.
    """
    joined = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    first, last = (sales.select(end("order_date")).scalar() for end in (F.min, F.max))
    first_period = F.ceil(F.date_diff(first, F.col("join_date")) / days).cast("int")
    last_period = (F.floor((F.date_diff(last, F.col("join_date")) + 1) / days) - 1).cast("int")
    periods = F.when(first_period <= last_period, F.sequence(first_period, last_period))
    counted = (
        joined.groupBy("join_date")
        .agg(F.count("*").alias("members"))
        .select("members", F.explode(periods).alias("period"))
        .groupBy("period")
        .agg(F.sum("members").alias("members"))
    )
    daily = priced_sales(sales, menu).groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent"))
    period = F.floor(F.date_diff("order_date", "join_date") / days).cast("int")
    bought = (
        daily.join(joined, "customer_id")
        .where(period.between(first_period, last_period))
        .groupBy("customer_id", period.alias("period"))
        .agg(F.sum("spent").alias("spent"))
        .groupBy("period")
        .agg(F.count("*").alias("buyers"), F.sum("spent").alias("spent"))
    )
    spent = F.coalesce("spent", F.lit(0)).cast(MONEY)
    return counted.join(bought, "period", "left").select(
        "period",
        "members",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        spent.alias("total_spent"),
        rounded_mean(scaled_units(spent, 2), F.col("members"), 2, 2, 22).alias("avg_spent"),
    )
