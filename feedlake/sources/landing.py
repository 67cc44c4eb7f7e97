"""The landing table, to which each ingestion run appends its articles."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.admission import (
    RequiredValueError,
    any_null_columns,
    assign_keys,
    get_max_key,
)
from feedlake.operators.cleaning import get_latest_batch
from feedlake.operators.partitioning import rebalance_for_write, is_small_input
from feedlake.schemas import LANDING_SCHEMA, REQUIRED_COLUMNS
from feedlake.sources.inputs import read_dataset
from feedlake.sources.table import Table

# Identify the fetch an article came from and its position within that fetch.
LINEAGE_COLUMNS = ("fetch_id", "entry_no")


class LandingTable(Table):
    """Articles partitioned by `extraction_date`, with surrogate keys and required columns.

    Each load stores its key high-water mark in its note, so assigning keys needs no table scan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LANDING_SCHEMA, partition_by="extraction_date")

    def insert(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Validate rows, assign keys above all existing ones and append the rows atomically.

        Returns the keyed rows, including any extra input columns. The result is empty if a load
        with this name is already committed. Raises `RequiredValueError` before writing.
        """
        if name and self.has(name):
            df = df.limit(0)
        keyed = assign_keys(df, top_key(self), REQUIRED_COLUMNS)
        self.append(
            rebalance_for_write(keyed.rows, "extraction_date"), name, str(keyed.top_key)
        )
        return keyed.rows

    def insert_traced(self, df: DataFrame, name: str) -> None:
        """Insert rows like `insert` and record their `LINEAGE_COLUMNS` by key in a lineage log."""
        if self.has(name):
            return
        keyed = assign_keys(df, top_key(self), REQUIRED_COLUMNS)
        self.create()
        self._origin_log().append(
            rebalance_for_write(keyed.rows.select("table_id", *LINEAGE_COLUMNS)),
            note=name,
        )
        self.append(
            rebalance_for_write(keyed.rows, "extraction_date"), name, str(keyed.top_key)
        )

    def origins(self, *load_names: str) -> DataFrame:
        """Return `table_id` and `LINEAGE_COLUMNS` for the named traced loads (default: all)."""
        return self._origin_log().read_loads(*self._traced_loads(load_names).values())

    def read_traced(self, *load_names: str) -> DataFrame:
        """Read the named traced loads (default: all), joined with their `LINEAGE_COLUMNS`."""
        joined_df = self.read_loads(*self._traced_loads(load_names)).join(
            self.origins(*load_names), "table_id"
        )
        return joined_df.select(*LINEAGE_COLUMNS, *LANDING_SCHEMA.names)

    def load_history(self, history_df: DataFrame) -> None:
        """Backfill rows with their original keys, skipping keys that already exist."""
        agg_exprs = any_null_columns(["table_id", *REQUIRED_COLUMNS]), F.max("table_id")
        null_columns, max_key = history_df.select(*agg_exprs).first()
        if null_columns:
            raise RequiredValueError(null_columns)
        new_df = history_df.join(self.read(), "table_id", "left_anti")
        output_df = (
            rebalance_for_write(new_df, "extraction_date")
            if is_small_input(history_df)
            else new_df
        )
        self.append(output_df, note=str(max_key or 0))

    def newest_day(self) -> datetime.date | None:
        """Return the latest `extraction_date` from partition paths, or None for an empty table."""
        return max(map(datetime.date.fromisoformat, self.partitions()), default=None)

    def read_latest(self) -> DataFrame:
        """Read the latest `extraction_date` partition."""
        latest_date = str(self.newest_day())
        return self.read_partitions(
            lambda partition_date: partition_date == latest_date
        )

    def _origin_log(self) -> Table:
        schema = "table_id bigint, fetch_id bigint, entry_no int"
        return Table(self.spark, f"{self.path}/_origins", schema)

    def _traced_loads(self, load_names: Sequence[str]) -> dict[str, str]:
        """Map the name of each committed traced load to the name of its lineage log load.

        Lineage is written before the data, so failed attempts can leave stale entries. The latest
        entry is used.
        """
        selected_names = {
            load.name
            for load in self.loads()
            if load.name in load_names or not load_names
        }
        return {
            load.note: load.name
            for load in self._origin_log().loads()
            if load.note in selected_names
        }


def top_key(table: Table) -> int:
    """Return the high-water mark: an upper bound on every `table_id` assigned in the table.

    Only loads that did not record a high-water mark in their note are scanned.
    """
    loads = table.loads()
    max_keys = [int(load.note) for load in loads if load.note.isdecimal()]
    if loads_to_scan := [load.name for load in loads if not load.note.isdecimal()]:
        max_keys.append(get_max_key(table.read_loads(*loads_to_scan)))
    return max(max_keys, default=0)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest batch from a `LandingTable` or any dataset with the landing schema."""
    table = Table.open(spark, path)
    if table and table.partition_by == "extraction_date":
        return LandingTable(spark, path).read_latest()
    return get_latest_batch(read_dataset(spark, path, LANDING_SCHEMA))
