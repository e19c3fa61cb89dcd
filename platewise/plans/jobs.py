"""Ready-to-run jobs: each reads the tables of a folder and returns a result.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame (the writing jobs return the
table as stored).  Parameters are the library defaults of the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import (
    cleaning,
    couriers,
    customers,
    ingredients,
    intake,
    loyalty,
    orders,
    planning,
    pricing,
    tables,
    trips,
    visits,
)
from platewise.sources.tables import Tables


def _lines(t: Tables) -> DataFrame:
    return cleaning.clean_customer_orders(t.customer_orders)


def _records(t: Tables, corrected: bool = False) -> DataFrame:
    return cleaning.clean_runner_orders(t.runner_orders, corrected=corrected)


# Loyalty -------------------------------------------------------------------

def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.customer_spend(t.restaurant_sales, t.menu)


def visit_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.visit_days(t.restaurant_sales)


def approx_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.approx_visit_days(t.restaurant_sales)


def first_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.first_items(t.restaurant_sales, t.menu)


def item_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.item_purchase_counts(t.restaurant_sales, t.menu)


def item_purchase_counts_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.item_purchase_counts_corrected(t.restaurant_sales, t.menu)


def favourite_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.favourite_items(t.restaurant_sales, t.menu)


def first_member_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.first_member_items(t.restaurant_sales, t.menu, t.members)


def last_premember_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.last_premember_items(t.restaurant_sales, t.menu, t.members)


def last_premember_items_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.last_premember_items(t.restaurant_sales, t.menu, t.members, corrected=True)


def premember_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.premember_totals(t.restaurant_sales, t.menu, t.members)


def loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.loyalty_points(t.restaurant_sales, t.menu)


def loyalty_points_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.loyalty_points(t.restaurant_sales, t.menu, customers=None)


def promo_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.promo_points(t.restaurant_sales, t.menu, t.members)


def promo_points_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.promo_points(t.restaurant_sales, t.menu, t.members, corrected=True)


def monthly_member_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.monthly_member_points(t.restaurant_sales, t.menu, t.members)


def sales_with_membership(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.sales_with_membership(t.restaurant_sales, t.menu, t.members)


def sales_with_membership_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.sales_with_membership(t.restaurant_sales, t.menu, t.members, corrected=True)


def member_purchase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.member_purchase_ranking(t.restaurant_sales, t.menu, t.members)


def member_purchase_ranking_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.member_purchase_ranking(
        t.restaurant_sales, t.menu, t.members, corrected=True
    )


def customer_loyalty_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.customer_loyalty_summary(t.restaurant_sales, t.menu, t.members)


# Cleaning and stored tables --------------------------------------------------

def clean_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.store_clean_lines(Tables(spark, folder).customer_orders)


def clean_runner_orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.store_clean_records(Tables(spark, folder).runner_orders)


def clean_runner_orders_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return tables.store_clean_records(Tables(spark, folder).runner_orders, corrected=True)


def write_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.write_ratings(Tables(spark, folder).ratings)


def delivered_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tables.delivered_order_lines(_lines(t), _records(t, corrected=True), t.pizza_names)


# Order metrics ---------------------------------------------------------------

def pizzas_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pizzas_ordered(_lines(Tables(spark, folder)))


def unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.unique_orders(_lines(Tables(spark, folder)))


def approx_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_unique_orders(_lines(Tables(spark, folder)))


def deliveries_per_runner(spark: SparkSession, folder: str) -> DataFrame:
    return orders.deliveries_per_runner(_records(Tables(spark, folder)))


def delivered_by_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.delivered_by_type(_lines(t), _records(t), t.pizza_names)


def delivered_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.delivered_by_customer_type(_lines(t), _records(t), t.pizza_names)


def largest_delivered_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.largest_delivered_order(_lines(t), _records(t))


def modification_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.modification_counts(_lines(t), _records(t))


def fully_modified_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.fully_modified_count(_lines(t), _records(t))


def pizzas_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pizzas_by_hour(_lines(Tables(spark, folder)))


def pizzas_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pizzas_by_weekday(_lines(Tables(spark, folder)))


def hourly_weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return orders.hourly_weekday_matrix(_lines(Tables(spark, folder)))


def undispatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orders.undispatched_orders(_lines(t), _records(t))


# Couriers and customer experience --------------------------------------------

def runner_signups_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.runner_signups_by_week(Tables(spark, folder).runners)


def avg_pickup_minutes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.avg_pickup_minutes(_lines(t), _records(t))


def avg_pickup_minutes_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.avg_pickup_minutes(_lines(t), _records(t), corrected=True)


def prep_time_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.prep_time_by_order_size(_lines(t), _records(t))


def prep_time_by_order_size_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.prep_time_by_order_size(_lines(t), _records(t), corrected=True)


def avg_distance_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.avg_distance_per_customer(_lines(t), _records(t))


def avg_distance_per_customer_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.avg_distance_per_customer(_lines(t), _records(t), corrected=True)


def delivery_duration_range(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.delivery_duration_range(_records(Tables(spark, folder)))


def delivery_duration_range_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.delivery_duration_range(_records(Tables(spark, folder), corrected=True))


def avg_runner_speed(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.avg_runner_speed(_records(Tables(spark, folder)))


def avg_runner_speed_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.avg_runner_speed(_records(Tables(spark, folder), corrected=True))


def runner_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.runner_delivery_rate(_records(Tables(spark, folder)))


def runner_delivery_rate_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.runner_delivery_rate(_records(Tables(spark, folder)), corrected=True)


def cancellation_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.cancellation_breakdown(_records(Tables(spark, folder)))


def ratings_by_runner(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.ratings_by_runner(t.ratings, _records(t))


def runner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return couriers.runner_scorecard(t.runners, _records(t, corrected=True), _lines(t))


# Ingredients -----------------------------------------------------------------

def standard_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.standard_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def top_extras(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.top_extras(_lines(t), t.pizza_toppings)


def top_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.top_exclusions(_lines(t), t.pizza_toppings)


def order_line_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients.order_line_arrays(_lines(Tables(spark, folder)))


def order_line_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.order_line_ingredients(_lines(t), t.pizza_names, t.pizza_recipes,
                                              t.pizza_toppings)


def order_line_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.order_line_labels(_lines(t), t.pizza_names)


def order_line_labels_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.order_line_labels_corrected(_lines(t), t.pizza_names, t.pizza_toppings)


def topping_usage_delivered(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.topping_usage_delivered(
        _lines(t), _records(t), t.pizza_recipes, t.pizza_toppings
    )


# Pricing and reports ---------------------------------------------------------

def gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.gross_revenue(_lines(t), _records(t), t.pizza_names)


def revenue_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.revenue_with_extras(_lines(t), _records(t), t.pizza_names)


def revenue_with_extras_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.revenue_with_extras(_lines(t), _records(t), t.pizza_names, corrected=True)


def net_earnings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.net_earnings(_lines(t), _records(t), t.pizza_names)


def net_earnings_by_runner(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.net_earnings_by_runner(_lines(t), _records(t), t.pizza_names)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.delivery_report(t.ratings, _records(t), _lines(t))


def delivery_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.delivery_report(t.ratings, _records(t, corrected=True), _lines(t), corrected=True)


def daily_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.daily_delivery_summary(_lines(t), _records(t), t.pizza_names)


def customer_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.customer_delivery_profile(_lines(t), _records(t))


def topping_usage_ranked(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingredients.topping_usage_ranked(_lines(t), _records(t), t.pizza_recipes, t.pizza_toppings)


def popular_custom_pizzas(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients.popular_custom_pizzas(_lines(Tables(spark, folder)))


def runner_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return couriers.runner_weekly_activity(_records(Tables(spark, folder), corrected=True))


def member_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loyalty.member_tier_report(t.restaurant_sales, t.menu, t.members)


# Visits -----------------------------------------------------------------------

def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return visits.items_bought_together(t.restaurant_sales, t.menu)


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return visits.member_retention(t.restaurant_sales, t.members)


def weekly_visit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return visits.weekly_visit_streaks(Tables(spark, folder).restaurant_sales)


# Customers --------------------------------------------------------------------

def monthly_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.monthly_sales_totals(t.restaurant_sales, t.menu, t.members)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.customer_rfm_scores(t.restaurant_sales, t.menu)


def spend_around_joining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customers.spend_around_joining(t.restaurant_sales, t.menu, t.members)


# Planning ---------------------------------------------------------------------

def topping_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return planning.topping_demand_forecast(_lines(t), _records(t), t.pizza_recipes, t.pizza_toppings)


def rating_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return planning.rating_drivers(t.ratings, _records(t, corrected=True), _lines(t))


# Trips ------------------------------------------------------------------------

def peak_trips_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trips.peak_trips_by_day(_records(Tables(spark, folder), corrected=True))


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return trips.courier_shifts(_records(Tables(spark, folder), corrected=True))


def pickup_wait_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return trips.pickup_wait_percentiles(_lines(t), _records(t, corrected=True))


# Intake -----------------------------------------------------------------------

def delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return intake.take_in(t.customer_orders, t.runner_orders, t.runners, t.pizza_names, t.pizza_toppings)
