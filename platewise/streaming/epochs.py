"""A restart-safe sink that keeps what each micro-batch produced.

Every micro-batch (epoch) is written to its own folder ``<path>/epoch=<id>``
with overwrite.  When a query restarts after a failure, Spark replays the
epoch that was not committed, with the same input, and the rewrite replaces
whatever part of it had been written: nothing is lost and nothing doubles.

Tables that are updated in place keep their changes only until the end of the run.
:class:`KeyedTable` then merges them into a stored table with one row per key, which is
what readers read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.store import current_folders, remove_own_folders, replace_table


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each epoch to its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def read_epochs(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all epochs with their ``epoch``; None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class KeyedTable:
    """A table under ``location`` with one current row per key, updated by a stream.

    :meth:`write` takes the micro-batches and :meth:`merge` ends a run.  A later epoch
    wins over an earlier one, and within an epoch the row with the greatest ``order``.
    Each stored row knows the epoch it came from, so a merge reads only the epochs after
    the newest one stored, and a merge that fails is made good by the next.  Once merged,
    the changes that this run wrote are removed.
    """

    def __init__(self, location: str, keys: Sequence[str], order: str | None = None):
        self.changes, self.table = f"{location}/changes", f"{location}/table"
        self.keys, self.order = list(keys), order
        self.written: list[str] = []

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Store the changes of one micro-batch."""
        self.written.append(f"{self.changes}/epoch={epoch_id}")
        epoch_writer(self.changes)(batch, epoch_id)

    def _latest(self, rows: DataFrame, order: Column) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
        return latest.select(*self.keys, "_row.*")

    def merge(self, spark: SparkSession) -> None:
        """Bring the stored table up to date with the changes written since the last merge."""
        changes, stored = read_epochs(spark, self.changes), self._stored(spark)
        if changes is not None and stored is not None:
            merged_up_to = stored.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
            changes = changes.where(F.col("epoch") > merged_up_to)
        if changes is not None and not (stored is not None and changes.isEmpty()):
            order = F.struct("epoch", self.order) if self.order else F.col("epoch")
            latest = self._latest(changes, order).drop(self.order or "")
            if stored is not None:
                latest = self._latest(stored.unionByName(latest), F.col("epoch"))
            replace_table(latest, self.table)
        remove_own_folders(spark, self.written)
        self.written = []

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        folders = current_folders(spark, self.table)
        return spark.read.parquet(*folders) if folders else None

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored table: one row per key."""
        stored = self._stored(spark)
        if stored is None:
            raise ValueError(f"no run has stored a table at {self.table} yet")
        return stored.drop("epoch")
