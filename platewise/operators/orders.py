"""Order metrics over clean lines and clean records.

``lines`` are clean order lines (one pizza each, repeats kept) and
``records`` clean dispatch records (one per order), as produced by
:mod:`platewise.operators.cleaning`.  An order is delivered when its record
has no named cancellation; orders without a record are not delivered.

The delivered check is a semi-join on ``order_id`` with no grouping by order
right after it, so adaptive execution can split the partition of an order that
holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.timeparts import weekday_sunday0
from platewise.operators.cleaning import delivered_records


def delivered_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Lines whose order has a record with no named cancellation."""
    delivered = delivered_records(records).select("order_id")
    return lines.join(delivered, "order_id", "left_semi")


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    """Lines with a pizza id, cancelled and undispatched orders included."""
    return lines.agg(F.count("pizza_id").alias("pizzas"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct order ids among the lines, counted exactly."""
    return lines.select("order_id").distinct().agg(F.count("order_id").alias("orders"))


def approx_unique_orders(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Sketch estimate of the distinct order ids.

    A DataSketches HLL sketch per task, merged into one: with
    ``2 ** 16`` buckets the relative standard error is about 0.4%, and
    repeated lines or large orders cannot raise the estimate.
    """
    return lines.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k))
        .cast("double")
        .alias("orders_estimate")
    )


def deliveries_per_runner(records: DataFrame) -> DataFrame:
    """Delivered records per courier; lines are not read."""
    return (
        delivered_records(records)
        .groupBy("runner_id")
        .agg(F.count("*").alias("deliveries"))
    )


def delivered_by_type(lines: DataFrame, records: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per type name; unknown pizza ids drop out."""
    per_type = delivered_lines(lines, records).groupBy("pizza_id").agg(F.count("*").alias("n"))
    return (
        per_type.join(names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("n").cast("bigint").alias("pizzas"))
    )


def delivered_by_customer_type(
    lines: DataFrame, records: DataFrame, names: DataFrame
) -> DataFrame:
    """Delivered pizzas per customer and type name."""
    delivered = delivered_lines(lines, records)
    per_type = delivered.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("n"))
    return (
        per_type.join(names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.sum("n").cast("bigint").alias("pizzas"))
    )


def largest_delivered_order(lines: DataFrame, records: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with the most lines; ties by smaller order id."""
    # An inner join stays above the count, so a hot order arrives as one count per task.
    counts = lines.groupBy("order_id").agg(F.count("*").alias("num_pizzas_ordered"))
    counts = counts.join(delivered_records(records).select("order_id").distinct(), "order_id")
    return counts.orderBy(F.desc("num_pizzas_ordered"), F.asc("order_id")).limit(k)


def _changed(lines: DataFrame):
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def modification_counts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with and without any change."""
    status = F.when(_changed(lines), "modified").otherwise("unmodified")
    return (
        delivered_lines(lines, records)
        .groupBy("customer_id", status.alias("modification_status"))
        .agg(F.count("*").alias("pizzas"))
    )


def fully_modified_count(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras; no row when none."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return (
        delivered_lines(lines.where(both), records)
        .groupBy(F.lit("exclusions and extras").alias("modification_status"))
        .agg(F.count("*").alias("pizzas"))
    )


def pizzas_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day (0-23) of the stored order time."""
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(
        F.count("*").alias("pizzas")
    )


def pizzas_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per weekday, Sunday 0 through Saturday 6."""
    return lines.groupBy(weekday_sunday0(F.col("order_time")).alias("dow")).agg(
        F.count("*").alias("pizzas")
    )


def hourly_weekday_matrix(lines: DataFrame) -> DataFrame:
    """Lines per (weekday, hour), for staffing."""
    return lines.groupBy(
        weekday_sunday0(F.col("order_time")).alias("dow"),
        F.hour("order_time").alias("hour"),
    ).agg(F.count("*").alias("pizzas"))


def hourly_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per one-hour window [start, start + 1 hour) of the stored order time."""
    return lines.groupBy(F.window("order_time", "1 hour").alias("window")).agg(
        F.count("*").alias("pizzas")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "pizzas",
    )


def undispatched_orders(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Orders with lines but no dispatch record, with their size and first time."""
    per_order = lines.groupBy("order_id").agg(
        F.min("order_time").alias("first_order_time"),
        F.count("*").alias("pizzas"),
    )
    return per_order.join(records.select("order_id"), "order_id", "left_anti")
