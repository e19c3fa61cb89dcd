"""Incremental versions of the cleaning and counting jobs.

Each ``run_*`` function starts a Structured Streaming query over the raw
table files of a folder, processes what has arrived (``availableNow``) and
waits for it; run again with the same ``location`` it resumes from its
checkpoint and processes only files that arrived since.  Results are stored
under ``location`` and read back with the matching ``read_*`` function.

* Clean lines are appended through the file sink, whose commit log makes each
  micro-batch land exactly once.
* Clean records, hourly counts and courier counts are tables updated in
  place: micro-batches write their new or changed rows, and each run ends by
  merging them into a stored table with one row per key (see
  :mod:`platewise.streaming.epochs`).
* Delivered revenue per day matches lines with dispatch records, which may arrive
  in any order.  Each micro-batch joins its new rows with what earlier ones stored,
  so the stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.numeric import price_of
from platewise.operators.cleaning import clean_customer_orders, clean_runner_orders
from platewise.operators.pricing import PRICES
from platewise.sources.schemas import CLEAN_CUSTOMER_ORDERS
from platewise.sources.store import new_location
from platewise.sources.tables import read_table
from platewise.streaming.epochs import KeyedTable, epoch_writer, read_epochs
from platewise.streaming.sources import stream_table


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _start(df: DataFrame, location: str, name: str, **sink) -> StreamingQuery:
    writer = df.writeStream.queryName(f"{name}_{abs(hash(location))}").option(
        "checkpointLocation", f"{location}/checkpoint"
    )
    writer = writer.trigger(availableNow=True)
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "append")).foreachBatch(
            sink["foreach_batch"]
        ).start()
    return writer.format("parquet").outputMode("append").start(f"{location}/table")


# Clean lines ------------------------------------------------------------------

def run_clean_lines(spark: SparkSession, folder: str, location: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Append the clean lines of newly arrived order-line files."""
    raw = stream_table(spark, folder, "customer_orders", max_files_per_trigger)
    _finish(_start(clean_customer_orders(raw), location, "clean_lines"))


def read_clean_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(CLEAN_CUSTOMER_ORDERS).parquet(f"{location}/table")


# Clean records, one current row per order --------------------------------------

def _current_records(location: str) -> KeyedTable:
    return KeyedTable(location, ["order_id"], order="_arrival")


def run_clean_records(spark: SparkSession, folder: str, location: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Merge the clean versions of newly arrived dispatch records by order."""
    raw = stream_table(spark, folder, "runner_orders", max_files_per_trigger)
    cleaned = clean_runner_orders(raw, keep=["_arrival"])
    table = _current_records(location)
    _finish(_start(cleaned, location, "clean_records", foreach_batch=table.write))
    table.merge(spark)


def read_clean_records(spark: SparkSession, location: str) -> DataFrame:
    """The current record of each order: its latest arrival."""
    return _current_records(location).read(spark).select(
        "order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation"
    )


# Running counts ------------------------------------------------------------------

def run_hourly_line_counts(spark: SparkSession, folder: str, location: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep lines per clock hour up to date; late lines update their hour.

    No watermark: a line counts however late it arrives.  The state holds one
    count per hour that has lines, so it grows with the calendar, not the data.
    """
    lines = clean_customer_orders(stream_table(spark, folder, "customer_orders",
                                               max_files_per_trigger))
    counts = lines.groupBy(F.window("order_time", "1 hour").alias("window")).agg(
        F.count("*").alias("pizzas")
    ).select("window.start", "window.end", "pizzas")
    table = KeyedTable(location, ["start"])
    _finish(_start(counts, location, "hourly_lines", mode="update", foreach_batch=table.write))
    table.merge(spark)


def read_hourly_line_counts(spark: SparkSession, location: str) -> DataFrame:
    return KeyedTable(location, ["start"]).read(spark).select(
        F.col("start").alias("window_start"), F.col("end").alias("window_end"), "pizzas"
    )


def run_runner_delivery_counts(spark: SparkSession, folder: str, location: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Keep delivered and cancelled record counts per courier up to date."""
    records = clean_runner_orders(stream_table(spark, folder, "runner_orders",
                                               max_files_per_trigger))
    counts = records.groupBy("runner_id").agg(
        F.count(F.when(F.col("cancellation").isNull(), 1)).alias("delivered"),
        F.count("cancellation").alias("cancelled"),
    )
    table = KeyedTable(location, ["runner_id"])
    _finish(_start(counts, location, "runner_counts", mode="update", foreach_batch=table.write))
    table.merge(spark)


def read_runner_delivery_counts(spark: SparkSession, location: str) -> DataFrame:
    return KeyedTable(location, ["runner_id"]).read(spark)


# Delivered revenue per day ----------------------------------------------------

def run_delivered_revenue_by_day(spark: SparkSession, folder: str, location: str,
                                 prices: Mapping[str, int] = PRICES,
                                 max_files_per_trigger: int | None = None) -> None:
    """Match arriving lines with arriving dispatch records; add up per day.

    A micro-batch holds new lines, new records or both.  It stores which orders have a
    record (``records``), and what became of the lines it looked at (``outcomes``): totals
    per day of delivered lines, and totals per order of lines whose record is still to
    come.  Only the latter are looked at again, with the next micro-batch.  All of this
    follows from the micro-batch and the ones before it, so a replay stores the same.
    """
    names = read_table(spark, folder, "pizza_names")
    lines = clean_customer_orders(
        stream_table(spark, folder, "customer_orders", max_files_per_trigger)
    ).join(names, "pizza_id", "left").select(
        "order_id",
        F.to_date("order_time").alias("order_date"),
        F.coalesce(price_of(F.col("pizza_name"), prices), F.lit(0)).alias("price"),
        F.lit(None).cast("boolean").alias("delivered"),
    )
    records = clean_runner_orders(
        stream_table(spark, folder, "runner_orders", max_files_per_trigger)
    ).select("order_id", F.col("cancellation").isNull().alias("delivered"))
    arrivals = lines.unionByName(records, allowMissingColumns=True).where(F.col("order_id").isNotNull())
    write_records, write_outcomes = epoch_writer(f"{location}/records"), epoch_writer(f"{location}/outcomes")

    def match(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        write_records(batch.where("delivered IS NOT NULL").select("order_id", "delivered"), epoch_id)
        known = read_epochs(spark, f"{location}/records").where(F.col("epoch") <= epoch_id).drop("epoch")
        open_lines = batch.where("delivered IS NULL").groupBy("order_id", "order_date").agg(
            F.count("*").alias("pizzas"), F.sum("price").alias("revenue")
        )
        earlier = read_epochs(spark, f"{location}/outcomes") if epoch_id else None
        if earlier is not None:
            waiting = earlier.where((F.col("epoch") == epoch_id - 1) & F.col("order_id").isNotNull())
            open_lines = open_lines.unionByName(waiting.drop("epoch"))
        settled = open_lines.join(known, "order_id", "left").where("delivered OR delivered IS NULL")
        outcomes = settled.groupBy(
            F.when(F.col("delivered").isNull(), F.col("order_id")).alias("order_id"), "order_date"
        ).agg(F.sum("pizzas").alias("pizzas"), F.sum("revenue").alias("revenue"))
        write_outcomes(outcomes, epoch_id)

    _finish(_start(arrivals, location, "delivered_revenue", foreach_batch=match))


def read_delivered_revenue_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Per day, the sum of what the micro-batches found delivered."""
    delivered = spark.read.parquet(f"{location}/outcomes").where(F.col("order_id").isNull())
    return delivered.groupBy("order_date").agg(
        F.sum("pizzas").alias("delivered_pizzas"), F.sum("revenue").alias("revenue")
    )


# Ready-to-run jobs over a folder, each in a fresh location ----------------------

def stream_clean_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    location = new_location(spark, "stream_clean_lines")
    run_clean_lines(spark, folder, location)
    return read_clean_lines(spark, location)


def stream_clean_runner_orders(spark: SparkSession, folder: str) -> DataFrame:
    location = new_location(spark, "stream_clean_records")
    run_clean_records(spark, folder, location)
    return read_clean_records(spark, location)


def stream_hourly_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    location = new_location(spark, "stream_hourly_lines")
    run_hourly_line_counts(spark, folder, location)
    return read_hourly_line_counts(spark, location)


def stream_runner_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    location = new_location(spark, "stream_runner_counts")
    run_runner_delivery_counts(spark, folder, location)
    return read_runner_delivery_counts(spark, location)


def stream_delivered_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    location = new_location(spark, "stream_delivered_revenue")
    run_delivered_revenue_by_day(spark, folder, location)
    return read_delivered_revenue_by_day(spark, location)
