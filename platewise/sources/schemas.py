"""Declared schemas of the restaurant and delivery tables.

Every table is read with one of these schemas instead of inferring it, so a
file with a drifted type fails at read time rather than deep inside a job.
All columns are nullable: the raw facts are dirty and the cleaning jobs decide
what a missing value means.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESTAURANT_SALES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]
)

MENU = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

RUNNERS = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PIZZA_NAMES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

PIZZA_RECIPES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.StringType()),
    ]
)

PIZZA_TOPPINGS = T.StructType(
    [
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# Cleaned tables written by the cleaning jobs.
CLEAN_CUSTOMER_ORDERS = CUSTOMER_ORDERS

CLEAN_RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance_km", T.DecimalType(12, 3)),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "restaurant_sales": RESTAURANT_SALES,
    "menu": MENU,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "ratings": RATINGS,
}

# Dimension tables that stay small however much the business grows: a menu,
# pizza types, their recipes and the topping list.
DIMENSIONS = ("menu", "pizza_names", "pizza_recipes", "pizza_toppings")
