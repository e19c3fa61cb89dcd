"""Expanding counted rows, and joining what holds for all equal rows, without hot tasks.

Several jobs first collapse identical rows into (row, count) pairs, which a
partial aggregation does cheaply even for a key that holds a large share of
the data.  When the result must again list every unit (every pizza of an
order, say), :func:`number_units` expands the counts.  Counts are first cut into
chunks that are spread over all tasks, so no single task has to emit a hot
group alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def spread_partitions(df: DataFrame) -> int:
    """Partitions that adaptive execution must not merge: the shuffle partition count, at least one per core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    except (TypeError, ValueError):
        return cores


def number_units(
    df: DataFrame, count_col: str, start_col: str, out_col: str, chunk: int = CHUNK
) -> DataFrame:
    """One row per unit of ``count_col``, numbered ``start + 1 .. start + n``.

    ``count_col`` and ``start_col`` are dropped from the result.
    """
    n, start = F.col(count_col), F.col(start_col)
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))
    chunks = df.where(n > 0).select("*", F.explode(pieces).alias("_chunk"))
    # A chunk row is small but expands to ``chunk`` rows, so adaptive execution
    # must not merge chunk partitions by their size: an explicit partition
    # count keeps them apart.  Hashing the whole row with its chunk index
    # spreads the chunks of every hot row, whatever its start.
    chunks = chunks.repartition(spread_partitions(df), *[F.col(c) for c in chunks.columns])
    first = start + F.col("_chunk") * chunk + 1
    last = start + F.least((F.col("_chunk") + 1) * chunk, n)
    units = chunks.select("*", F.explode(F.sequence(first, last)).alias(out_col))
    return units.drop("_chunk", count_col, start_col)


def _matching(keys: list[str]) -> Column:
    """Equal ``keys`` of the frames named ``rows`` and ``kinds``, nulls being equal."""
    return reduce(Column.__and__, (F.col(f"rows.{k}").eqNullSafe(F.col(f"kinds.{k}")) for k in keys))


def join_kinds(rows: DataFrame, kinds: DataFrame, values: DataFrame, keys: list[str], share: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``values`` that has the same ``keys``; nulls match.

    ``kinds`` counts the rows of each combination of ``keys`` as ``n``.  Combinations
    with one in ``share`` rows or more, of which there are at most ``share``, are
    broadcast.  Only rows of the others are shuffled, so none of them fills a task.
    """
    frequent = kinds.where(F.col("n") * share >= kinds.select(F.sum("n")).scalar()).select(*keys)
    frequent, values = F.broadcast(frequent.alias("kinds")), values.alias("rows")
    common = F.broadcast(values.join(frequent, _matching(keys), "left_semi").alias("kinds"))
    others = values.join(frequent, _matching(keys), "left_anti").alias("kinds")
    rows, added = rows.alias("rows"), [F.col(f"kinds.{c}") for c in values.columns if c not in keys]
    rare = rows.join(frequent, _matching(keys), "left_anti").alias("rows")
    parts = (part.join(own, _matching(keys)).select("rows.*", *added) for part, own in ((rows, common), (rare, others)))
    return reduce(DataFrame.unionByName, parts)
