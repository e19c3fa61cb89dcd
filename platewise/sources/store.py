"""Stored tables: where jobs write their outputs and how they read them back.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and a
lost executor never takes a stored table with it.  Only a local session with
no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="platewise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for a table called ``name``."""
    return f"{storage_root(spark)}/platewise/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def store_and_read(
    df: DataFrame, path: str | None = None, name: str = "table"
) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as stored.

    Reading the written files back also cuts the lineage: later stages
    recompute nothing upstream of the write, even after an executor loss.
    """
    spark = df.sparkSession
    path = path or new_location(spark, name)
    write_table(df, path)
    return read_stored(spark, path, df.schema)


def remove_own_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders that the caller itself wrote in this run and that nothing reads any more."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the completely written folders of a replaceable table, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    written = [s.getPath() for s in files.listStatus(folder) if s.isDirectory()]
    complete = [p.getName() for p in written if files.exists(p.suffix("/_SUCCESS"))]
    named = [name for name in complete if name.startswith(("version-", "append-"))]
    return sorted(named, key=lambda name: name.split("-")[1])


def _split(names: list[str]) -> tuple[list[str], list[str]]:
    """The folders that an older table left behind, and those of the current one."""
    versions = [i for i, name in enumerate(names) if name.startswith("version-")]
    first = versions[-1] if versions else len(names)
    return names[:first], names[first:]


def _next_number(names: list[str]) -> str:
    """A number above those of all folders so far, also if a writer's clock is late."""
    newest = int(names[-1].split("-")[1]) if names else 0
    return f"{max(time.time_ns(), newest + 1):020d}"


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up the table at ``path``: its newest version and what was appended since."""
    return [f"{path}/{name}" for name in _split(_folders(spark, path))[1]]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions, which only readers that began before the last change still use.

    Nothing here removes them: the table's owner does, once those readers are done.
    """
    return [f"{path}/{name}" for name in _split(_folders(spark, path))[0]]


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether :func:`replace_table` has stored a table at ``path``."""
    return bool(current_folders(spark, path))


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` as it is now; no rows if there is none."""
    folders = current_folders(spark, path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as stored.

    The new version is written beside the old one and becomes current once it is
    complete.  A failed write leaves the old table as it was, and ``df`` may
    itself be read from it.  See :func:`superseded_folders` for old versions.
    """
    number = _next_number(_folders(df.sparkSession, path))
    return store_and_read(df, f"{path}/version-{number}")


def append_to_table(df: DataFrame, path: str) -> DataFrame:
    """Add the rows of ``df`` to the table at ``path`` and return the whole table as stored.

    Only the new rows are written, to a folder of their own, in as few files as their
    size asks for.  They belong to the table once the folder is complete, so a failed
    append leaves the table as it was.  Appends may run side by side; a replacement that
    starts while an append is running may leave its rows out.
    """
    spark = df.sparkSession
    names = _folders(spark, path)
    write_table(df.hint("rebalance"), f"{path}/append-{_next_number(names)}-{uuid.uuid4().hex}")
    return read_current(spark, path, df.schema)
