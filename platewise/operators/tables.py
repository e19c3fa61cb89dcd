"""Jobs that store tables: cleaned facts, ratings, new pizza types, a wide fact.

Each writes Parquet and returns the table as stored (read back from the
written files), which also cuts the lineage for any job that builds on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import text
from platewise.functions.numeric import price_of
from platewise.operators.cleaning import (
    clean_customer_orders,
    clean_runner_orders,
    delivered_records,
    require_unique,
)
from platewise.operators.pricing import PRICES
from platewise.sources import schemas
from platewise.sources.store import (
    append_to_table,
    has_table,
    new_location,
    replace_table,
    storage_root,
    store_and_read,
)


def store_clean_lines(customer_orders: DataFrame, path: str | None = None) -> DataFrame:
    """Clean the raw order lines and store them."""
    return store_and_read(clean_customer_orders(customer_orders), path, "clean_lines")


def store_clean_records(runner_orders: DataFrame, path: str | None = None,
                        corrected: bool = False) -> DataFrame:
    """Check that order ids are unique, clean the dispatch records and store them."""
    require_unique(runner_orders, "order_id")
    records = clean_runner_orders(runner_orders, corrected=corrected)
    return store_and_read(records, path, "clean_records")


def write_ratings(ratings: DataFrame, path: str | None = None) -> DataFrame:
    """Replace the stored ratings table with ``ratings``; return it as stored.

    The table lies at ``path``, by default at one fixed place in the shared folder.
    """
    typed = ratings.select(F.col("order_id").cast("bigint"), F.col("rating").cast("int"))
    return replace_table(typed, path or f"{storage_root(ratings.sparkSession)}/platewise/ratings")


def append_rows(base: DataFrame, new_rows: DataFrame, path: str | None = None,
                name: str = "table") -> DataFrame:
    """Append ``new_rows`` to the table at ``path`` and return the table as stored.

    The table starts as ``base`` if nothing is stored at ``path`` yet.  Later appends
    write only their new rows.  There is no duplicate check: appending a row twice
    stores it twice.
    """
    spark, schema = base.sparkSession, base.schema
    path = path or new_location(spark, name)
    if not has_table(spark, path):
        replace_table(base, path)
    return append_to_table(new_rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields]), path)


def append_pizza_names(names: DataFrame, new_names: DataFrame,
                       path: str | None = None) -> DataFrame:
    """Add pizza types to the stored pizza_names table."""
    base = names.select(
        [F.col(f.name).cast(f.dataType) for f in schemas.PIZZA_NAMES.fields]
    )
    return append_rows(base, new_names, path, "pizza_names")


def append_pizza_recipes(recipes: DataFrame, new_recipes: DataFrame,
                         path: str | None = None) -> DataFrame:
    """Add recipes, as id-list text stored exactly as given."""
    base = recipes.select(
        [F.col(f.name).cast(f.dataType) for f in schemas.PIZZA_RECIPES.fields]
    )
    return append_rows(base, new_recipes, path, "pizza_recipes")


def delivered_order_lines(lines: DataFrame, records: DataFrame, names: DataFrame,
                          prices: Mapping[str, int] = PRICES,
                          path: str | None = None) -> DataFrame:
    """Store one wide row per delivered pizza line for reporting.

    ``records`` should be the corrected records.  Lines of orders without a
    record are left out; unknown pizza types keep a null name and price.
    """
    trips = delivered_records(records).select(
        "order_id", "runner_id", "distance_km", "duration_min"
    )
    wide = (
        lines.join(trips, "order_id")
        .join(names, "pizza_id", "left")
        .select(
            "order_id",
            "customer_id",
            "pizza_id",
            "order_time",
            "pizza_name",
            price_of(F.col("pizza_name"), prices).cast("int").alias("price"),
            "runner_id",
            "distance_km",
            "duration_min",
            text.id_list(F.col("exclusions")).alias("exclusion_ids"),
            text.id_list(F.col("extras")).alias("extra_ids"),
        )
    )
    return store_and_read(wide, path, "delivered_order_lines")
