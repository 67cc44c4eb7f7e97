"""Change data capture for tables whose day partitions may be overwritten, such as by a repair."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedlake.functions.text import fingerprint
from feedlake.operators.skew import semi_join
from feedlake.sources.table import ADD, REPLACE_DAYS, Load, Table


def read_changed_rows(
    table: Table, load_names: Collection[str], key: Sequence[str]
) -> DataFrame:
    """Return the rows that the named loads appended or, if a `key` is given, updated.

    For an overwritten day, only rows that differ are returned. They are compared by hash to avoid
    shuffling text. Each row is returned once, in its current version, so that an old version never
    follows a newer one. Rows deleted by an overwrite are not reported.
    """
    loads = table.loads()
    selected_loads = [load for load in loads if load.name in load_names]
    if not (
        key
        and selected_loads
        and any(x.kind == REPLACE_DAYS and x >= selected_loads[0] for x in loads)
    ):
        return table.read_loads(
            *(load.name for load in selected_loads if load.kind == ADD)
        )
    written_df = table.read_loads(*load_names)
    days = {
        str(row[0])
        for row in written_df.select(table.partition_by).distinct().collect()
    }
    current_df, previous_df = (
        t.read_partitions(days.__contains__)
        for t in (table, _PreLoadSnapshot(table, selected_loads[0]))
    )
    row_hash = fingerprint(*map(col, table.schema.names))
    changed_keys = current_df.select(*key, row_hash).subtract(
        previous_df.select(*key, row_hash)
    )
    return semi_join(current_df, changed_keys.join(written_df, list(key), "semi"), key)


class _PreLoadSnapshot(Table):
    """A snapshot of a table immediately before the given load."""

    def __init__(self, table: Table, load: Load) -> None:
        super().__init__(
            table.spark, table.path, table.schema, table.partition_by, table.key
        )
        self._end = load

    def loads(self) -> list[Load]:
        return [load for load in super().loads() if load < self._end]
