"""Revenue, earnings and per-order / per-day / per-customer reports.

Pizza types are priced by name; every other type is unpriced.  Lines are
counted per order and pizza type before they meet the records, and prices are
attached to those counts from ``pizza_names``.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import text
from platewise.functions.numeric import price_of, rounded_mean, scaled_units
from platewise.functions.timeparts import elapsed_seconds, minute_field, pickup_timestamp, whole_minutes
from platewise.operators.cleaning import delivered_records
from platewise.operators.couriers import rounded_speed
from platewise.operators.orders import delivered_lines

# Menu prices of the two priced pizza types, in dollars.
PRICES: Mapping[str, int] = {"Meatlovers": 12, "Vegetarian": 10}
COST_PER_KM = Decimal("0.30")
EARNINGS = "decimal(38,5)"


def _priced_counts(lines: DataFrame, names: DataFrame, prices: Mapping[str, int],
                   keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Line counts per ``keys`` and pizza type, with the type's name and price."""
    counts = lines.groupBy(*keys, "pizza_id").agg(F.count("*").alias("n"))
    named = counts.join(names, "pizza_id")
    return named.withColumn("price", price_of(F.col("pizza_name"), prices))


def gross_revenue(lines: DataFrame, records: DataFrame, names: DataFrame,
                  prices: Mapping[str, int] = PRICES) -> DataFrame:
    """Price of every delivered pizza of a priced type, summed."""
    priced = _priced_counts(delivered_lines(lines, records), names, prices, keys=())
    return priced.agg(F.sum(F.col("n") * F.col("price")).cast("bigint").alias("revenue"))


def revenue_with_extras(lines: DataFrame, records: DataFrame, names: DataFrame,
                        prices: Mapping[str, int] = PRICES, extra_fee: int = 1,
                        corrected: bool = False) -> DataFrame:
    """Delivered revenue plus a fee per extra topping.

    As originally written, the fee is charged per character left in the
    extras text once every ', ' is removed (topping 10 costs two), and a type
    whose delivered pizzas have no extras at all loses its whole revenue.
    With ``corrected`` each listed extra id costs ``extra_fee`` once.
    """
    delivered = delivered_lines(lines, records)
    if corrected:
        per_line = delivered.groupBy("pizza_id", "extras").agg(F.count("*").alias("n"))
        named = per_line.join(names, "pizza_id")
        price = price_of(F.col("pizza_name"), prices)
        extras = F.coalesce(F.array_size(text.id_list(F.col("extras"))), F.lit(0))
        pays = F.when(price.isNotNull(), (price + extras * extra_fee) * F.col("n"))
        return named.agg(F.sum(pays).cast("bigint").alias("revenue"))
    chars = F.length(F.replace(F.col("extras"), F.lit(", "), F.lit("")))
    per_type = delivered.groupBy("pizza_id").agg(
        F.count("*").alias("n"), F.sum(chars * extra_fee).alias("fees")
    )
    named = per_type.join(names, "pizza_id")
    per_name = named.groupBy("pizza_name").agg(
        F.sum("n").alias("n"), F.sum("fees").alias("fees")
    )
    total = F.col("n") * price_of(F.col("pizza_name"), prices) + F.col("fees")
    return per_name.agg(F.sum(total).cast("bigint").alias("revenue"))


def _order_earnings(lines: DataFrame, records: DataFrame, names: DataFrame,
                    prices: Mapping[str, int], cost_per_km: Decimal) -> DataFrame:
    """Per delivered order with a distance: revenue minus distance pay."""
    priced = _priced_counts(lines, names, prices).where(F.col("price").isNotNull())
    revenue = priced.groupBy("order_id").agg(F.sum(F.col("n") * F.col("price")).alias("revenue"))
    trips = delivered_records(records).where(F.col("distance_km").isNotNull())
    joined = revenue.join(trips.select("order_id", "runner_id", "distance_km"), "order_id")
    return joined.select(
        "order_id",
        "runner_id",
        (F.col("revenue") - F.col("distance_km") * F.lit(cost_per_km)).alias("earning"),
    )


def net_earnings(lines: DataFrame, records: DataFrame, names: DataFrame,
                 prices: Mapping[str, int] = PRICES,
                 cost_per_km: Decimal = COST_PER_KM) -> DataFrame:
    """Revenue of delivered orders minus courier pay per km, charged once per order."""
    earnings = _order_earnings(lines, records, names, prices, cost_per_km)
    return earnings.agg(F.sum("earning").cast(EARNINGS).alias("net_earnings"))


def net_earnings_by_runner(lines: DataFrame, records: DataFrame, names: DataFrame,
                           prices: Mapping[str, int] = PRICES,
                           cost_per_km: Decimal = COST_PER_KM) -> DataFrame:
    """:func:`net_earnings` per courier, with the number of orders."""
    earnings = _order_earnings(lines, records, names, prices, cost_per_km)
    return earnings.groupBy("runner_id").agg(
        F.count("*").alias("orders"), F.sum("earning").cast(EARNINGS).alias("net_earnings")
    )


def delivery_report(ratings: DataFrame, records: DataFrame, lines: DataFrame,
                    corrected: bool = False) -> DataFrame:
    """One row per rated order: customer, courier, rating, wait, speed, pizzas.

    Identical rating rows count once.  The wait is the minutes field of the
    elapsed time from order to pickup as originally written, or the whole
    minutes with ``corrected`` (pass corrected records too).  Cancelled
    orders and null ratings are kept.
    """
    to_minutes = whole_minutes if corrected else minute_field
    per_time = lines.groupBy("order_id", "customer_id", "order_time").agg(
        F.count("*").alias("n")
    )
    joined = ratings.distinct().join(records, "order_id").join(per_time, "order_id")
    pickup = pickup_timestamp(F.col("pickup_time"))
    wait = to_minutes(elapsed_seconds(F.col("order_time"), pickup))
    speed = rounded_speed(F.col("distance_km"), F.col("duration_min"))
    return joined.groupBy(
        "order_id",
        "customer_id",
        "runner_id",
        "rating",
        "pickup_time",
        wait.cast("bigint").alias("time_btwn_order_pickup_min"),
        "duration_min",
        speed.alias("avg_speed_km_per_min"),
    ).agg(F.sum("n").cast("bigint").alias("num_pizzas"))


def daily_delivery_summary(lines: DataFrame, records: DataFrame, names: DataFrame,
                           prices: Mapping[str, int] = PRICES) -> DataFrame:
    """Per order day: orders, pizzas, delivered pizzas, cancellations, revenue."""
    counts = lines.groupBy(
        F.to_date("order_time").alias("order_date"), "order_id", "pizza_id"
    ).agg(F.count("*").alias("n"))
    named = counts.join(names, "pizza_id", "left")
    price = F.coalesce(price_of(F.col("pizza_name"), prices), F.lit(0))
    per_order = named.groupBy("order_date", "order_id").agg(
        F.sum("n").alias("pizzas"),
        F.sum(F.when(F.col("pizza_name").isNotNull(), F.col("n") * price)).alias("revenue"),
    )
    status = records.select("order_id", F.lit(True).alias("dispatched"), "cancellation")
    joined = per_order.join(status, "order_id", "left")
    delivered = F.col("dispatched") & F.col("cancellation").isNull()
    return joined.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.coalesce(F.sum(F.when(delivered, F.col("pizzas"))), F.lit(0)).cast("bigint").alias(
            "delivered_pizzas"
        ),
        F.count(F.col("cancellation")).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("revenue"))), F.lit(0)).cast("bigint").alias(
            "revenue"
        ),
    )


def customer_delivery_profile(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, deliveries, cancellations, changes, distance."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("pizzas"), F.count(F.when(changed, 1)).alias("changed")
    )
    status = records.select(
        "order_id", F.lit(True).alias("dispatched"), "cancellation", "distance_km"
    )
    joined = per_order.join(status, "order_id", "left")
    delivered = F.col("dispatched") & F.col("cancellation").isNull()
    known = F.col("distance_km").isNotNull()
    return joined.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.coalesce(F.sum(F.when(delivered, F.col("pizzas"))), F.lit(0)).cast("bigint").alias(
            "delivered_pizzas"
        ),
        F.count(F.col("cancellation")).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("changed"))), F.lit(0)).cast("bigint").alias(
            "modified_pizzas"
        ),
        rounded_mean(
            F.sum(F.when(known, scaled_units(F.col("distance_km"), 3))),
            F.count(F.when(known, 1)),
            3,
            2,
            12,
        ).alias("avg_distance_km"),
    )
