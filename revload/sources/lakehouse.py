"""Bronze, silver and gold tables: plain data folders, registered in the session catalog.

Data is written to a staging folder, then moved to the table's fixed location once complete::

    <root>/<layer>/<table>                            current data only
    <root>/_work/<layer>/<table>/incoming-<id>        staging folder of an uncommitted write
    <root>/_work/<layer>/<table>/v00000002/replaced   data replaced by version 2

A write commits when its staging folder is renamed to its version number. If the job stops after
that, the next job to open the table completes the pending moves. Jobs therefore never read a
partial write, and can overwrite a table from a query that reads it. Each table supports one writer
at a time: a write fails at commit if the table has changed, which prevents lost updates.
"""

import json
import logging
import re
import uuid
from collections.abc import Container
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from revload.functions.dates import utc_month
from revload.sources.folders import Folder
from revload.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

_MONTH_PARTITION_COLUMN = "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_record.json"


class MissingTableError(LookupError):
    """A required table has not been written by an upstream job."""


class UnsuitableTableError(ValueError):
    """A table or catalog entry exists but is incompatible with the job."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job read its state."""


class BucketSpec(NamedTuple):
    """Hash bucketing on a column, so that joins and windows on it avoid a shuffle."""

    column: str
    number: int


@dataclass(frozen=True)
class TableState:
    """Table metadata at a given ``version``. ``notes`` holds custom metadata from the writer.

    If ``monthly_by`` is set, data is partitioned by that column's UTC month, as ``month=<day>``.
    """

    version: int
    rows: int
    schema: StructType
    file_format: str
    buckets: BucketSpec | None
    monthly_by: str | None
    notes: dict[str, Any]

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "TableState":
        buckets = record["buckets"] and BucketSpec(*record["buckets"])
        return cls(
            **record
            | {"schema": StructType.fromJson(record["schema"]), "buckets": buckets}
        )

    def to_record(self) -> dict[str, Any]:
        """Return a JSON-serializable dict. It has no paths, so the lakehouse can be relocated."""
        return vars(self) | {"schema": self.schema.jsonValue()}


class Table:
    """A lakehouse table, readable by catalog name or directly from its ``folder``."""

    def __init__(self, lake: "Lakehouse", layer: str, name: str):
        self.spark = lake.spark
        self.namespace = f"{lake.prefix}{layer}"
        self.name = f"{self.namespace}.{name}"
        self.folder = lake.root / f"{layer}/{name}"
        self.work = lake.root / f"_work/{layer}/{name}"
        self._file_format = lake.file_format

    def state(self) -> TableState | None:
        """Complete any pending moves and return the latest committed state, or None if absent."""
        commit_dir = self.work.last_match("v*")
        return commit_dir and self._install(commit_dir)

    def stored_state(self) -> TableState:
        """Like :meth:`state`, but raise ``MissingTableError`` if the table has no commits."""
        state = self.state()
        if state is None:
            raise MissingTableError(
                f"{self.name} has not been stored under {self.folder.uri}"
            )
        return state

    def overwrite(
        self,
        rows: DataFrame,
        buckets: BucketSpec | None = None,
        monthly_by: str | None = None,
        **notes: Any,
    ) -> TableState:
        """Overwrite the data, schema and layout (plain, bucketed or partitioned by month)."""
        if buckets and monthly_by:
            raise ValueError("a table is stored in buckets or by month, not both")
        planned = TableState(
            0, 0, rows.schema, self._file_format, buckets, monthly_by, notes
        )
        return self._publish(rows, self.state(), planned, [self.folder])

    def rewrite(self, base: TableState, rows: DataFrame, **notes: Any) -> TableState:
        """Overwrite with rows derived from the ``base`` state, preserving its layout and notes."""
        planned = replace(base, rows=0, schema=rows.schema, notes=base.notes | notes)
        return self._publish(rows, base, planned, [self.folder])

    def rewrite_months(
        self,
        base: TableState,
        months: Container[int | None],
        rows: DataFrame,
        /,
        **notes: Any,
    ) -> TableState:
        """Like :meth:`rewrite`, for the given month partitions. New columns are null elsewhere."""
        folders = self._month_folders(months)
        retained_count = base.rows - self._load(folders, base).count()
        planned = replace(
            base, rows=retained_count, schema=rows.schema, notes=base.notes | notes
        )
        return self._publish(rows, base, planned, folders)

    def append(self, rows: DataFrame, **notes: Any) -> TableState:
        """Append rows atomically. Table columns missing from the input read as null."""
        base = self.state()
        if base is None:
            return self.overwrite(rows, **notes)
        stored_types = dict(_column_types(base.schema))
        mismatched_cols = [
            name for name, dtype in rows.dtypes if stored_types.get(name) != dtype
        ]
        if mismatched_cols:
            raise ValueError(
                f"columns {mismatched_cols} do not match those of {self.name}"
            )
        return self._publish(rows, base, replace(base, notes=notes), [])

    def register(self) -> bool:
        """Register the table if its name is unused; return whether the catalog entry matches it."""
        state, entry = self.stored_state(), self._entry()
        if entry is None:
            self._create_entry(state)
            return True
        self.spark.catalog.refreshTable(self.name)
        return entry.get("location") == self.folder.uri and self._describes(
            entry, state
        )

    def read(self) -> DataFrame:
        """Read by catalog name, falling back to the folder if the catalog entry does not match."""
        return self.spark.table(self.name) if self.register() else self.read_folder()

    def read_folder(self) -> DataFrame:
        """Read directly from the table folder, bypassing the catalog."""
        return self._load([self.folder], self.stored_state())

    def read_months(self, months: Container[int | None]) -> DataFrame:
        """Read only the partitions for the given month numbers; None selects the null partition."""
        return self._load(self._month_folders(months), self.stored_state())

    def read_stream(self) -> DataFrame:
        """Read the table folder as a stream of existing rows and subsequent appends."""
        state = self.stored_state()
        reader = self.spark.readStream.options(recursiveFileLookup=True)
        return reader.load(self.folder.uri, state.file_format, state.schema)

    def unused_folders(self) -> list[Folder]:
        """List folders containing replaced data or abandoned or in-progress writes."""
        self.state()
        paths = [*self.work.matches("incoming-*"), *self.work.matches("v*/replaced")]
        return [self.work / path.removeprefix(f"{self.work.uri}/") for path in paths]

    def _load(self, folders: list[Folder], state: TableState) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True)
        return reader.load(
            [folder.uri for folder in folders], state.file_format, state.schema
        )

    def _month_folders(self, months: Container[int | None]) -> list[Folder]:
        names = (
            path.rpartition("/")[2]
            for path in self.folder.matches(f"{_MONTH_PARTITION_COLUMN}=*")
        )
        return [
            self.folder / name
            for name in names
            if _parse_partition_month(name) in months
        ]

    def _publish(
        self,
        rows: DataFrame,
        base: TableState | None,
        planned: TableState,
        replaced: list[Folder],
    ) -> TableState:
        """Stage rows, add them to the ``planned`` count and commit in place of ``replaced``."""
        entry = self._entry()
        if entry and entry["type"] != "EXTERNAL":
            raise UnsuitableTableError(
                f"{self.name} is taken by an object that owns its data"
            )
        if base is None and self.folder.exists():
            raise UnsuitableTableError(
                f"{self.folder.uri} exists, but no write to it is recorded"
            )

        staging_dir = self.work / f"incoming-{uuid.uuid4().hex}"
        self._write(rows, staging_dir / "rows", planned)
        # Counting the staged rows reads only the file footers.
        staged_df = self._load([staging_dir / "rows"], planned)
        version = base.version + 1 if base else 1
        new_state = replace(
            planned, version=version, rows=planned.rows + staged_df.count()
        )
        layer_prefix = f"{self.folder.parent.uri}/"
        paths = [
            folder.uri.removeprefix(layer_prefix)
            for folder in replaced
            if folder.exists()
        ]
        staging_dir.write_json(
            _METADATA_FILE, {"state": new_state.to_record(), "replaces": paths}
        )
        if self.state() != base:
            raise ConcurrentWriteError(self.name)

        commit_dir = self.work / f"v{version:08d}"
        staging_dir.move_to(commit_dir)
        self._update_entry(entry, self._install(commit_dir))
        log.info("%s now holds %d rows", self.name, new_state.rows)
        return new_state

    def _install(self, commit_dir: Folder) -> TableState:
        """Complete a commit's pending file moves and return its table state."""
        metadata = commit_dir.read_json(_METADATA_FILE)
        data_dir = commit_dir / "rows"
        if data_dir.exists():
            for path in metadata["replaces"]:
                if not (commit_dir / f"replaced/{path}").exists():
                    (self.folder.parent / path).move_to(commit_dir / f"replaced/{path}")
            data_dir.merge_into(self.folder)
            if data_dir.exists():
                data_dir.move_to(commit_dir / "emptied")
        return TableState.from_record(metadata["state"])

    def _write(self, rows: DataFrame, folder: Folder, state: TableState) -> None:
        if state.buckets:
            self._write_buckets(rows, folder, state)
        elif state.monthly_by:
            is_date = state.schema[state.monthly_by].dataType == DateType()
            month = (
                F.trunc(state.monthly_by, "month")
                if is_date
                else utc_month(state.monthly_by)
            )
            monthly_df = rows.withColumn(_MONTH_PARTITION_COLUMN, month).hint(
                "rebalance", _MONTH_PARTITION_COLUMN
            )
            monthly_df.write.save(
                folder.uri, state.file_format, partitionBy=_MONTH_PARTITION_COLUMN
            )
            if not folder.last_match(f"{_MONTH_PARTITION_COLUMN}=*"):
                # Write an empty file so that other readers can still infer the schema.
                rows.limit(0).write.save(
                    (folder / f"{_MONTH_PARTITION_COLUMN}={_NULL_PARTITION}").uri,
                    state.file_format,
                )
        else:
            rows.write.save(folder.uri, state.file_format)

    def _write_buckets(
        self, rows: DataFrame, folder: Folder, state: TableState
    ) -> None:
        """Write bucketed files through a temporary external table.

        Spark requires a catalog entry for bucketed writes. Dropping it leaves the files in place.
        """
        column, num_buckets = state.buckets
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        self._create_namespace()
        writer = rows.repartition(num_buckets, column).write.bucketBy(
            num_buckets, column
        )
        writer.saveAsTable(temp_table, state.file_format, path=folder.uri)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _entry(self) -> dict[str, Any] | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _describes(self, entry: dict[str, Any], state: TableState) -> bool:
        schema_matches = self.spark.table(self.name).dtypes == _column_types(
            state.schema
        )
        return schema_matches and _parse_bucket_spec(entry) == state.buckets

    def _update_entry(self, entry: dict[str, Any] | None, state: TableState) -> None:
        """Sync the catalog entry after a write.

        The entry is recreated only if it cannot be altered to match. Its properties are preserved.
        """
        if entry is None:
            self._create_entry(state)
            return
        if entry.get("location") != self.folder.uri:
            log.warning("%s stays the name of %s", self.name, entry.get("location"))
            return
        self.spark.catalog.refreshTable(self.name)
        catalog_dtypes = self.spark.table(self.name).dtypes
        if (
            catalog_dtypes != _column_types(state.schema)[: len(catalog_dtypes)]
            or _parse_bucket_spec(entry) != state.buckets
        ):
            self.spark.sql(f"DROP TABLE {self.name}")
            self._create_entry(
                state, entry.get("table_properties"), entry.get("comment")
            )
        elif added := state.schema[len(catalog_dtypes) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({added.toNullable().toDDL()})"
            )

    def _create_entry(
        self,
        state: TableState,
        properties: dict | None = None,
        comment: str | None = None,
    ) -> None:
        clauses = [
            "OPTIONS (recursiveFileLookup 'true')",
            f"LOCATION {_quote_sql_string(self.folder.uri)}",
        ]
        if state.buckets:
            clauses.append("CLUSTERED BY ({}) INTO {} BUCKETS".format(*state.buckets))
        if comment:
            clauses.append(f"COMMENT {_quote_sql_string(comment)}")
        if properties:
            pairs = (
                f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
                for key, value in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        self._create_namespace()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({state.schema.toNullable().toDDL()}) "
            f"USING {state.file_format} {' '.join(clauses)}"
        )

    def _create_namespace(self) -> None:
        location = _quote_sql_string(self.folder.parent.uri)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {location}"
        )


class Lakehouse:
    """Tables stored under one root folder, named ``<prefix><layer>.<table>`` in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a namespace prefix takes letters, digits and _, not {prefix!r}"
            )
        if re.search(r"[*?{}\[\]]", str(root)):
            raise ValueError(f"Spark would read the folder name {root} as a pattern")
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse with unique namespaces. Its files are deleted on exit."""
        root = scratch_folder(spark)
        lake = cls(spark, root.uri, prefix=f"scratch_{uuid.uuid4().hex[:12]}_")
        lake.root = root
        return lake

    def bronze(self, name: str) -> Table:
        return Table(self, "bronze", name)

    def silver(self, name: str) -> Table:
        return Table(self, "silver", name)

    def gold(self, name: str) -> Table:
        return Table(self, "gold", name)

    def model(self, name: str) -> Table:
        return Table(self, "models", name)

    def register_tables(self) -> dict[str, Table]:
        """Register all stored tables in the catalog, as needed by sessions without a metastore."""
        tables = [table for table in self._tables() if table.state()]
        if conflicts := [table.name for table in tables if not table.register()]:
            raise UnsuitableTableError(
                f"the catalog has other tables named {', '.join(conflicts)}"
            )
        return {table.name: table for table in tables}

    def unused_folders(self) -> list[str]:
        """List folders of replaced data and abandoned writes for a retention job to expire.

        In-progress writes are indistinguishable from abandoned ones, so apply a minimum age.
        """
        return [
            folder.uri for table in self._tables() for folder in table.unused_folders()
        ]

    def _tables(self) -> list[Table]:
        return [
            Table(self, *path.split("/")[-2:])
            for path in self.root.matches("_work/*/*")
        ]


def _parse_partition_month(name: str) -> int | None:
    match = re.fullmatch(rf"{_MONTH_PARTITION_COLUMN}=([+-]?\d+)-(\d+)-01", name)
    return match and int(match[1]) * 12 + int(match[2]) - 1


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _parse_bucket_spec(entry: dict[str, Any]) -> BucketSpec | None:
    if "bucket_columns" not in entry:
        return None
    return BucketSpec(entry["bucket_columns"][0], int(entry["num_buckets"]))


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
