"""Restaurant loyalty analytics over till lines, the menu and members.

Inputs: ``sales`` (customer_id, order_date, product_id; no key, repeated rows
each count), ``menu`` (product_id unique, product_name, price) and
``members`` (customer_id unique, join_date).

Scale notes.  A single customer may hold a large share of all till lines, so
nothing here sorts or windows raw lines by customer.  Lines are first reduced
by a partial (map-side) aggregation to one row per customer and day, or per
customer, day, item and price, which bounds every later window over a customer
to its days times the menu.  Jobs that list sale rows work on the counted rows
and expand them only at the end.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.skew import number_units

POINTS = "decimal(38,2)"


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sale rows whose product is on the menu, with its name and price.

    Rows with a null or unknown product_id drop out; repeats are kept.
    """
    return sales.join(menu, "product_id").select(
        "customer_id", "order_date", "product_id", "product_name", "price"
    )


def _joined_members(members: DataFrame) -> DataFrame:
    """Members that have a join date."""
    return members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")


def _rate(product_name: Column, bonus_product: str, rate: int, multiplier: int) -> Column:
    """Points per dollar: ``rate``, times ``multiplier`` for the bonus item."""
    is_bonus = product_name.eqNullSafe(F.lit(bonus_product))
    return F.when(is_bonus, F.lit(rate * multiplier)).otherwise(F.lit(rate))


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases."""
    return (
        priced_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total_amt_spent"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, over all till lines."""
    days = sales.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count("order_date").alias("visit_days"))


def approx_visit_days(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct purchase days per customer.

    Each customer's days go into a DataSketches HLL sketch (``hll_sketch_agg``)
    that is built per task and merged after the shuffle, so a customer with a
    third of all lines still ships one small sketch per task.  A sketch keeps
    exact coupons until it holds about ``2 ** lg_config_k / 4`` values, so the
    few hundred days of a till history are counted with no hash loss, and
    repeated lines cannot raise the estimate.
    """
    return sales.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("order_date"), lg_config_k))
        .cast("double")
        .alias("visit_days_estimate")
    )


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct item names bought on each customer's first priced day.

    A customer's distinct (day, item) rows are at most its days times the
    menu, so the window over a customer stays small even for a hot customer.
    """
    day_items = priced_sales(sales, menu).select("customer_id", "order_date", "product_name")
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    return (
        day_items.distinct()
        .withColumn("_first", first)
        .where(F.col("order_date") == F.col("_first"))
        .select("customer_id", "product_name")
    )


def item_purchase_counts(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per item name; ids that share a name count together."""
    per_product = sales.groupBy("product_id").agg(F.count("*").alias("n"))
    return (
        per_product.join(menu, "product_id")
        .groupBy("product_name")
        .agg(F.sum("n").alias("times_purchased"))
    )


def item_purchase_counts_corrected(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased item name(s), ties kept."""
    counts = item_purchase_counts(sales, menu)
    top = counts.select(F.max("times_purchased")).scalar()
    return counts.where(F.col("times_purchased") == top)


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item name(s), ties kept, rank 1."""
    counts = (
        priced_sales(sales, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count("*").alias("times_purchased"))
    )
    # At most one row per customer and menu name reaches this window.
    best = F.max("times_purchased").over(Window.partitionBy("customer_id"))
    return (
        counts.withColumn("best", best)
        .where(F.col("times_purchased") == F.col("best"))
        .select(
            "customer_id",
            "product_name",
            "times_purchased",
            F.lit(1).cast("bigint").alias("rank"),
        )
    )


def _sale_counts(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Identical priced sale rows counted: one row per customer, day, item and price.

    Jobs that list sale rows work on these counts, which partial aggregation
    builds before any shuffle, and expand them only at the end.  The raw
    sales are then read once and never shuffled whole.
    """
    return (
        priced_sales(sales, menu)
        .groupBy("customer_id", "order_date", "product_name", "price")
        .agg(F.count("*").alias("n"))
    )


def _expand(counts: DataFrame) -> DataFrame:
    """One row per counted sale again; a hot count is spread over tasks."""
    counts = counts.withColumn("_start", F.lit(0).cast("bigint"))
    return number_units(counts, "n", "_start", "_unit").drop("_unit")


def _on_boundary_day(counts: DataFrame, members: DataFrame, on_side: Column,
                     pick: Callable[[Column], Column]) -> DataFrame:
    """Sale rows on the one day per member that ``pick`` chooses among ``on_side`` days.

    Counted rows of a customer are at most its days times the menu, so the
    window over a customer stays small even when one customer is hot.
    """
    joined = counts.join(_joined_members(members), "customer_id").where(on_side)
    day = pick(F.col("order_date")).over(Window.partitionBy("customer_id"))
    chosen = (
        joined.withColumn("_day", day)
        .where(F.col("order_date") == F.col("_day"))
        .select("customer_id", "product_name", "n")
    )
    return _expand(chosen).select("customer_id", "product_name")


def first_member_items(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Sale rows on each member's first purchase day on or after joining."""
    on_or_after = F.col("order_date") >= F.col("join_date")
    return _on_boundary_day(_sale_counts(sales, menu), members, on_or_after, F.min)


def last_premember_items(
    sales: DataFrame, menu: DataFrame, members: DataFrame, corrected: bool = False
) -> DataFrame:
    """Sale rows on each member's last purchase day up to joining.

    The join day itself counts as before joining; with ``corrected`` only days
    strictly before the join day count.
    """
    before = (
        F.col("order_date") < F.col("join_date")
        if corrected
        else F.col("order_date") <= F.col("join_date")
    )
    return _on_boundary_day(_sale_counts(sales, menu), members, before, F.max)


def premember_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    daily = (
        priced_sales(sales, menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("n"), F.sum("price").alias("spent"))
    )
    return (
        daily.join(_joined_members(members), "customer_id")
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("n").cast("bigint").alias("total_items"),
            F.sum("spent").cast("decimal(22,2)").alias("total_spent"),
        )
    )


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    bonus_product: str = "sushi",
    rate: int = 10,
    multiplier: int = 2,
    customers: tuple[str, ...] | None = ("A", "B"),
) -> DataFrame:
    """Points per customer: ``rate`` per dollar, times ``multiplier`` for the bonus item.

    Only the listed ``customers`` are reported; ``customers=None`` reports
    every customer.  The customer filter reaches the Parquet scan.
    """
    if customers is not None:
        sales = sales.where(F.col("customer_id").isin(list(customers)))
    priced = priced_sales(sales, menu)
    points = F.col("price") * _rate(F.col("product_name"), bonus_product, rate, multiplier)
    return priced.groupBy("customer_id").agg(F.sum(points).cast(POINTS).alias("points"))


def _days_since_join(order_date: Column, join_date: Column) -> Column:
    return F.datediff(order_date, join_date)


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_product: str = "sushi",
    rate: int = 10,
    multiplier: int = 2,
    window_days: int = 7,
    cutoff: dt.date | str = "2021-02-01",
    corrected: bool = False,
) -> DataFrame:
    """Members' points before ``cutoff`` with a first-week promotion.

    A purchase made 0 to ``window_days - 1`` days after joining, or of the
    bonus item, earns ``rate * multiplier`` per dollar; other purchases earn
    ``rate``.

    As originally written (default), a non-bonus purchase exactly
    ``window_days`` days after joining earns nothing, and purchases of one
    member that agree in date, price and points count once.  With
    ``corrected`` every purchase scores and day ``window_days`` earns the base
    rate.  A member with no join date earns the bonus rate on the bonus item;
    corrected, the base rate on everything else too.
    """
    cutoff = F.lit(cutoff).cast("date") if isinstance(cutoff, str) else F.lit(cutoff)
    is_bonus = F.col("product_name").eqNullSafe(F.lit(bonus_product))
    priced = priced_sales(sales, menu).where(F.col("order_date") < cutoff)
    # Everything the points depend on, reduced per customer before the join.
    keys = ["customer_id", "order_date", "price", "is_bonus"]
    grouped = priced.groupBy("customer_id", "order_date", "price", is_bonus.alias("is_bonus"))
    reduced = grouped.agg(F.count("*").alias("n"))
    joined = reduced.join(members.select("customer_id", "join_date"), "customer_id")
    d = _days_since_join(F.col("order_date"), F.col("join_date"))
    double = F.lit(rate * multiplier)
    base = F.lit(rate)
    bonus = F.col("is_bonus")
    if corrected:
        in_window = (d >= 0) & (d <= window_days - 1)
        per_unit = F.when(F.coalesce(in_window, F.lit(False)) | bonus, double).otherwise(base)
        return joined.groupBy("customer_id").agg(
            F.sum(F.col("price") * per_unit * F.col("n")).cast(POINTS).alias("points")
        )
    in_window = (d >= 0) & (d < window_days)
    outside = (d < 0) | (d > window_days)
    per_unit = F.when(in_window | bonus, double).when(~bonus & outside, base)
    earned = (
        joined.select(*keys[:3], (F.col("price") * per_unit).alias("points"))
        .where(F.col("points").isNotNull())
        .distinct()
    )
    return earned.groupBy("customer_id").agg(F.sum("points").cast(POINTS).alias("points"))


def monthly_member_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_product: str = "sushi",
    rate: int = 10,
    multiplier: int = 2,
    window_days: int = 7,
) -> DataFrame:
    """Members' points per calendar month over the whole history.

    Every purchase scores: ``rate * multiplier`` per dollar in the first
    ``window_days`` days from joining or for the bonus item, else ``rate``.
    """
    is_bonus = F.col("product_name").eqNullSafe(F.lit(bonus_product))
    daily = (
        priced_sales(sales, menu)
        .groupBy("customer_id", "order_date", is_bonus.alias("is_bonus"))
        .agg(F.sum("price").alias("spent"))
    )
    joined = daily.join(members.select("customer_id", "join_date"), "customer_id")
    d = _days_since_join(F.col("order_date"), F.col("join_date"))
    in_window = F.coalesce((d >= 0) & (d <= window_days - 1), F.lit(False))
    per_unit = F.when(in_window | F.col("is_bonus"), F.lit(rate * multiplier)).otherwise(
        F.lit(rate)
    )
    return joined.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum(F.col("spent") * per_unit).cast(POINTS).alias("points"))


def member_tier_report(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    tiers: tuple[tuple[str, int], ...] = (("Gold", 5000), ("Silver", 1000)),
    lowest: str = "Bronze",
) -> DataFrame:
    """Every member's points over the whole history and the card tier they reach.

    ``tiers`` lists each tier with the points it starts at, highest first.
    Members who never bought have no points and the lowest tier.
    """
    monthly = monthly_member_points(sales, menu, members)
    earned = monthly.groupBy("customer_id").agg(F.sum("points").alias("points"))
    points = F.coalesce("points", F.lit(0)).cast(POINTS)
    tier = F.lit(lowest)
    for name, start in reversed(tiers):
        tier = F.when(points >= start, name).otherwise(tier)
    report = members.select("customer_id").join(earned, "customer_id", "left")
    return report.select("customer_id", points.alias("points"), tier.alias("tier"))


def sales_with_membership(
    sales: DataFrame, menu: DataFrame, members: DataFrame, corrected: bool = False
) -> DataFrame:
    """Every priced sale with name, price and a membership flag.

    The flag is 'Y' when the customer has a join date at all (default) or,
    with ``corrected``, when they had joined on or before the sale date.
    """
    joined = priced_sales(sales, menu).join(_joined_members(members), "customer_id", "left")
    if corrected:
        is_member = F.col("join_date") <= F.col("order_date")
    else:
        is_member = F.col("join_date").isNotNull()
    return joined.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.when(is_member, "Y").otherwise("N").alias("member"),
    )


def member_purchase_ranking(
    sales: DataFrame, menu: DataFrame, members: DataFrame, corrected: bool = False
) -> DataFrame:
    """Priced sales flagged by membership on their date, member sales ranked.

    A member sale's rank is 1 plus the number of the customer's priced sales
    on earlier days: all of them as originally written, or with ``corrected``
    only those made as a member, so each member's ranks start at 1.
    """
    joined = _sale_counts(sales, menu).join(_joined_members(members), "customer_id", "left")
    joined_yet = F.col("join_date") <= F.col("order_date")
    counts_as_earlier = joined_yet if corrected else F.col("order_date").isNotNull()
    counted = F.when(counts_as_earlier, F.col("n")).otherwise(0)
    # Counted rows of a customer are at most its days times the menu.  The
    # frame holds every row of a strictly earlier day.
    earlier = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum(counted).over(earlier), F.lit(0)) + 1
    flagged = joined.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.when(joined_yet, "Y").otherwise("N").alias("member"),
        F.when(joined_yet, rank.cast("bigint")).alias("ranking"),
        "n",
    )
    return _expand(flagged)


def customer_loyalty_summary(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_product: str = "sushi",
    rate: int = 10,
    multiplier: int = 2,
) -> DataFrame:
    """One profile row per known customer: spend, visit days, points, membership.

    Customers come from the till lines and from members; guests with no
    customer id are left out.
    """
    priced = sales.join(menu, "product_id", "left")
    points = F.col("price") * _rate(F.col("product_name"), bonus_product, rate, multiplier)
    daily = (
        priced.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"), F.sum(points).alias("points"))
    )
    per_customer = daily.groupBy("customer_id").agg(
        F.sum("spent").alias("spent"),
        F.count("order_date").alias("visit_days"),
        F.sum("points").alias("points"),
    )
    known = members.where(F.col("customer_id").isNotNull()).select("customer_id", "join_date")
    profile = per_customer.join(known, "customer_id", "full")
    return profile.select(
        "customer_id",
        F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
        F.coalesce("points", F.lit(0)).cast(POINTS).alias("points"),
        "join_date",
        F.when(F.col("join_date").isNotNull(), "Y").otherwise("N").alias("is_member"),
    )
