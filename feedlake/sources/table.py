"""A Parquet table with atomic, idempotent writes.

Every write is a *load*: a new subdirectory that is committed only once Spark writes its `_SUCCESS`
marker. A job that fails midway therefore leaves the table unchanged. Each load name is committed
at most once, which lets jobs resume and streams replay a micro-batch safely.

Files are never deleted or modified; `unused_folders` lists the directories that are safe to
remove. Concurrent writers are not supported.
"""

import datetime
import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from feedlake.sources import files

# Write modes: append, overwrite the whole table, or overwrite a range of date partitions.
ADD = "add"
REPLACE_ALL = "all"
REPLACE_DAYS = "days"

# A keyed table is compacted once readers would have to merge more than this many loads.
MAX_MERGED_LOADS = 24

_DEFINITION_FILE = "_table.json"
_COMMIT_MARKERS_DIR = "_finished"
_LOAD_COLUMN = "load"
_SAFE_NAME_RE = re.compile(r"[\w.-]*")


class Load(NamedTuple):
    """A single write. `note` is short metadata in the path, readable without opening a file."""

    number: int
    kind: str
    name: str
    note: str

    @classmethod
    def at(cls, path: str) -> "Load":
        """Parse the load from a path relative to the table root."""
        number, kind, name, note = (
            path.split("/")[0].removeprefix(f"{_LOAD_COLUMN}=").split("~")
        )
        return cls(int(number), kind, name, note)

    @property
    def folder(self) -> str:
        """The load's directory name under the table root. These names sort in write order."""
        return f"{_LOAD_COLUMN}={self.number:09d}~{self.kind}~{self.name}~{self.note}"

    def replaces_day(self, iso_date: str) -> bool:
        """Return whether this load's date range overwrites earlier data for `iso_date`."""
        start_date, _, end_date = self.note.partition("_")
        return self.kind == REPLACE_DAYS and start_date <= iso_date <= end_date


class Table:
    """A table at `path` with a declared schema.

    With a `key`, rows from later loads supersede earlier rows with the same key. With
    `partition_by`, filters on that column prune partitions; a key must not change partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.key = list(key)

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Table | None":
        """Open the table at `path`, or return None if it does not exist."""
        stored_json = files.read(spark, f"{path}/{_DEFINITION_FILE}")
        if stored_json is None:
            return None
        definition = json.loads(stored_json)
        return Table(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    def create(self) -> None:
        """Create the table if it does not exist. Raise if it exists with a different definition."""
        definition = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "key": self.key,
        }
        definition_path = f"{self.path}/{_DEFINITION_FILE}"
        stored_json = files.read(self.spark, definition_path)
        if stored_json is None:
            if files.find(self.spark, self.path, "[!_.]*"):
                raise ValueError(f"{self.path} holds files that belong to no table")
            files.write(self.spark, definition_path, json.dumps(definition).encode())
        elif json.loads(stored_json) != definition:
            raise ValueError(f"the table at {self.path} has another definition")

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        return [
            Load.at(path)
            for path in files.find(self.spark, self.path, f"{_LOAD_COLUMN}=*/_SUCCESS")
        ]

    def has(self, name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return bool(
            files.find(self.spark, self.path, f"{_LOAD_COLUMN}=*~*~{name}~*/_SUCCESS")
        )

    def append(self, df: DataFrame, name: str | None = None, note: str = "") -> None:
        """Append rows, matching columns by name, unless the named load is already committed."""
        self._write(df, ADD, name, note)

    def replace(self, df: DataFrame, name: str | None = None, note: str = "") -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        self._write(df, REPLACE_ALL, name, note)

    def replace_days(
        self,
        df: DataFrame,
        start_date: datetime.date,
        end_date: datetime.date,
        name: str | None = None,
    ) -> None:
        """Overwrite the partitions in an inclusive date range, clearing any missing from `df`."""
        in_range_df = df.filter(
            f"{self.partition_by} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        self._write(in_range_df, REPLACE_DAYS, name, f"{start_date}_{end_date}")

    def upsert(self, df: DataFrame, name: str | None = None, note: str = "") -> None:
        """Upsert `df`, which must be unique by key. Only its rows are written (merge-on-read)."""
        if not self.key:
            raise ValueError("upsert needs a table with a key")
        self.append(df, name, note)
        if len(self._live_loads()) > MAX_MERGED_LOADS:
            self.replace(self.read(), note=note)

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        return self._merged(self._live_folders())

    def read_partitions(self, wanted: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose string value satisfies `wanted`, without listing other files."""
        partition_dirs = [
            directory
            for directory in self._live_partitions()
            if wanted(_value(directory))
        ]
        return self._merged(partition_dirs)

    def partitions(self, name: str | None = None) -> set[str]:
        """Return the string values of non-empty partitions, optionally for the named load only."""
        return {
            _value(path)
            for path in self._live_partitions()
            if name in (None, Load.at(path).name)
        }

    def announce(self) -> str:
        """Write commit markers for appends and partition overwrites; return the marker directory.

        Each marker contains its load's name. A stream that reads the markers never sees an
        abandoned or in-progress load.
        """
        markers_dir = f"{self.path}/{_COMMIT_MARKERS_DIR}"
        existing_markers = set(files.find(self.spark, markers_dir, "*"))
        if not existing_markers:
            files.write_file_atomically(self.spark, f"{markers_dir}/_begun", b"")
        for load in self.loads():
            if load.kind != REPLACE_ALL and str(load.number) not in existing_markers:
                files.write_file_atomically(
                    self.spark, f"{markers_dir}/{load.number}", load.name.encode()
                )
        return markers_dir

    def read_loads(self, *load_names: str) -> DataFrame:
        """Read only the rows written by the named loads."""
        selected_names = set(load_names)
        return self._scan(
            [load.folder for load in self.loads() if load.name in selected_names]
        ).drop(_LOAD_COLUMN)

    def unused_folders(self) -> list[str]:
        """List superseded and abandoned load directories, excluding any possibly in progress."""
        live_loads = {Load.at(directory) for directory in self._live_folders()}
        min_live_number = min((load.number for load in live_loads), default=0)
        max_live_number = max((load.number for load in live_loads), default=0)
        committed_loads = set(self.loads())
        return [
            f"{self.path}/{load.folder}"
            for load in self._begun_loads()
            if load.number
            < (min_live_number if load in committed_loads else max_live_number)
        ]

    def _begun_loads(self) -> list[Load]:
        return [
            Load.at(path)
            for path in files.find(self.spark, self.path, f"{_LOAD_COLUMN}=*")
        ]

    def _live_loads(self) -> list[Load]:
        loads = self.loads()
        start = max(
            (i for i, load in enumerate(loads) if load.kind == REPLACE_ALL), default=0
        )
        return loads[start:]

    def _live_folders(self) -> list[str]:
        loads = self._live_loads()
        if any(load.kind == REPLACE_DAYS for load in loads):
            return self._live_partitions()
        return [load.folder for load in loads]

    def _live_partitions(self) -> list[str]:
        loads = set(self._live_loads())
        overwrites = [load for load in loads if load.kind == REPLACE_DAYS]

        def is_live(partition_dir: str) -> bool:
            source_load = Load.at(partition_dir)
            later_overwrites = (
                load for load in overwrites if load.number > source_load.number
            )
            return source_load in loads and not any(
                load.replaces_day(_value(partition_dir)) for load in later_overwrites
            )

        partition_dirs = files.find(
            self.spark, self.path, f"{_LOAD_COLUMN}=*/{self.partition_by}=*"
        )
        return list(filter(is_live, partition_dirs))

    def _merged(self, directories: Sequence[str]) -> DataFrame:
        if not self.key or len(directories) < 2:
            return self._scan(directories).drop(_LOAD_COLUMN)
        base_df = self._scan(directories[:1]).drop(_LOAD_COLUMN)
        changes_df = self._scan(directories[1:])
        latest_row = max_by(struct(*self.schema.names), _LOAD_COLUMN).alias("row")
        latest_changes_df = (
            changes_df.groupBy(*self.key).agg(latest_row).select("row.*")
        )
        return latest_changes_df.unionByName(
            base_df.join(changes_df, self.key, "left_anti")
        )

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_LOAD_COLUMN, StringType())])
        if not directories:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{directory}" for directory in directories))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(self, df: DataFrame, kind: str, name: str | None, note: str) -> None:
        if not _SAFE_NAME_RE.fullmatch(f"{name or ''}{note}"):
            raise ValueError(
                "names and notes may hold only letters, digits, '_', '.' and '-'"
            )
        if not (name and self.has(name)):
            self._write_load(df, kind, name, note)
        if files.find(self.spark, self.path, _COMMIT_MARKERS_DIR):
            self.announce()

    def _write_load(
        self, df: DataFrame, kind: str, name: str | None, note: str
    ) -> None:
        self.create()
        next_number = max((load.number for load in self._begun_loads()), default=0) + 1
        load = Load(next_number, kind, name or uuid.uuid4().hex, note)
        writer = df.selectExpr(*map(_build_cast_sql, self.schema)).write
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{load.folder}")


def _value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]


def _build_cast_sql(field: StructField) -> str:
    """Build SQL that casts a column to its declared type; a null required value fails the load."""
    cast_expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    if not field.nullable:
        cast_expr = f"coalesce({cast_expr}, raise_error('null in required column {field.name}'))"
    return f"{cast_expr} AS `{field.name}`"
