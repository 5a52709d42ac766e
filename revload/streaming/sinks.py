"""Exactly-once streaming sinks for lakehouse tables.

Spark may replay its last micro-batch after a restart. The batch ID is committed atomically with
the batch's rows, so a replayed batch can be detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revload.sources.lakehouse import Table

# Boolean column on a change record: false marks a tombstone for its key.
ACTIVE_COLUMN = "stands"

BEFORE_FIRST_BATCH = -1
COMPACT_AFTER_BATCHES = 64

_CURRENT_ROWS_SQL = """
SELECT {columns}
FROM (
    SELECT {merged}, row_number() OVER (PARTITION BY {keys} ORDER BY {version} DESC) AS age
    FROM {log}
)
WHERE age = 1 AND {stands_if}
"""


class LostCheckpointError(RuntimeError):
    """Raised when a table contains batches that are missing from its stream's checkpoint."""


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch is already committed to the table."""
    last_committed_id = _last_batch_id(table)
    if batch_id < last_committed_id:
        raise LostCheckpointError(table.name)
    return batch_id == last_committed_id


def foreach_batch_once(
    stream: DataFrame, table: Table, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` for each new batch; it must record ``batch_id`` in table metadata."""
    checkpoint = table.work / "_checkpoint"
    if _last_batch_id(table) > BEFORE_FIRST_BATCH and not checkpoint.exists():
        raise LostCheckpointError(table.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            # A replayed batch must still run, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.uri)
        .foreachBatch(process_batch)
    )


def append_to(stream: DataFrame, table: Table) -> DataStreamWriter:
    """Append every row of the stream to the table."""
    return foreach_batch_once(
        stream, table, lambda df, batch_id: table.append(df, batch_id=batch_id)
    )


def _last_batch_id(table: Table) -> int:
    state = table.state()
    return (
        state.notes.get("batch_id", BEFORE_FIRST_BATCH) if state else BEFORE_FIRST_BATCH
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: a changelog, ``log``, and a one-row-per-key view, ``<log>_current``.

    A batch appends only the keys it changed instead of rewriting the table. The view selects the
    change with the highest ``version`` per key, with ``summed`` columns totaled over all of that
    key's changes, and filters by the SQL predicate ``stands_if``. Periodic log compaction bounds
    the number of rows per key that the view has to merge.
    """

    log: Table
    keys: list[str]
    version: str = "batch_id"
    summed: tuple[str, ...] = ()
    stands_if: str = ACTIVE_COLUMN
    compact_after: int = COMPACT_AFTER_BATCHES

    @property
    def name(self) -> str:
        return f"{self.log.name}_current"

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Apply a stream with at most one change per key per batch, such as an aggregation."""
        return foreach_batch_once(changes, self.log, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch of changes. If ``ACTIVE_COLUMN`` is absent, all of them are upserts."""
        if ACTIVE_COLUMN not in changes.columns:
            changes = changes.withColumn(ACTIVE_COLUMN, F.lit(True))
        log_df = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        appended = self.log.append(log_df, batch_id=batch_id)
        if batch_id > 0 and batch_id % self.compact_after == 0:
            self.log.rewrite(appended, self._standing(self.log.read()))
        self._register(log_df)

    def read(self) -> DataFrame:
        """Return the current active rows, using the view if the catalog points to this log."""
        log_df = self.log.read_folder()
        if not self.log.register():
            return self._standing(log_df).drop(ACTIVE_COLUMN, "batch_id")
        self._register(log_df)
        return self.log.spark.table(self.name)

    def _standing(self, changes: DataFrame) -> DataFrame:
        return self.log.spark.sql(self._query("{log}", changes, hidden=()), log=changes)

    def _register(self, log_df: DataFrame) -> None:
        if not self.log.spark.catalog.tableExists(self.name):
            query = self._query(
                self.log.name, log_df, hidden=(ACTIVE_COLUMN, "batch_id")
            )
            self.log.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {query}")

    def _query(self, log_name: str, log_df: DataFrame, hidden: tuple[str, ...]) -> str:
        keys = ", ".join(self.keys)
        select_exprs = {name: name for name in log_df.columns} | {
            name: f"CAST(sum({name}) OVER (PARTITION BY {keys}) AS {data_type}) AS {name}"
            for name, data_type in log_df.dtypes
            if name in self.summed
        }
        return _CURRENT_ROWS_SQL.format(
            columns=", ".join(name for name in select_exprs if name not in hidden),
            merged=", ".join(select_exprs.values()),
            keys=keys,
            version=self.version,
            stands_if=self.stands_if,
            log=log_name,
        )
