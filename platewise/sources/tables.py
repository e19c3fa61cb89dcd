"""Reading the source tables.

A table named ``t`` lives at ``<folder>/t.parquet``, which may be a single
Parquet file or a directory of part files.  Tables are always read with their
declared schema, so column pruning and filter pushdown reach the Parquet scan
and no schema-inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.schemas import SCHEMAS

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder.

    Each table is read at most once per instance.  Whether a join broadcasts a
    table is left to Spark, which knows its size in bytes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
