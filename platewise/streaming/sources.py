"""Reading the raw tables as streams of newly arriving files.

A table folder (``<folder>/<name>.parquet/`` holding part files) is streamed
directly; a table stored as a single Parquet file is streamed from its parent
folder with a file-name filter, since a stream source must be a folder.  New
files are picked up in arrival order; the stream's checkpoint records which
files were consumed, so a restart neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.schemas import SCHEMAS
from platewise.sources.tables import table_path


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is one file rather than a folder of part files."""
    # Listing the files needs no schema inference; any schema will do.
    files = spark.read.schema("probe string").parquet(path).inputFiles()
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` of ``folder`` with its declared schema.

    Each row also carries ``_arrival``: the file's modification time, its path
    and the row's position in it, which orders rows by arrival.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        path = folder
    stream = reader.parquet(path)
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return stream.select("*", arrival.alias("_arrival"))
