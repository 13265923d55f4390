"""A merge-on-read table on plain Parquet that supports upserts without full rewrites."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.sources.outputs import (
    MAX_OPEN_VERSIONS,
    OutputFolder,
    TableFolder,
    union_tables,
)

_CHANGES_TABLE = "changes"


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row for each ``key``, ordered by ``newest_by`` (nulls sort lowest).

    A merge writes only its own changes, so its cost is independent of the table size. Reads deduplicate by key
    across all change sets, and :meth:`compact` combines the recent ones.
    """

    output: OutputFolder
    key: Sequence[str]
    newest_by: Sequence[str]
    max_open_tables: int = MAX_OPEN_VERSIONS

    def merge(self, tag: str, changes_df: DataFrame, **side_tables: DataFrame) -> None:
        """Atomically upsert ``changes_df`` and append ``side_tables``, unless ``tag`` is already committed.

        The tag is an idempotency key, so it must identify the exact input. Merges are order-independent, so those
        with different tags may run concurrently.
        """
        if not self.output.has_tag(tag):
            with self.output.publish(tag) as version:
                version.write_all(
                    {_CHANGES_TABLE: self._newest(changes_df), **side_tables}
                )

    def compact(self) -> None:
        """Compact recent change sets if there are more than ``max_open_tables``. Must not run during a merge."""

        def merge_versions(
            versions: Sequence[TableFolder], target: TableFolder
        ) -> None:
            tables = union_tables(versions)
            target.write_all(
                tables | {_CHANGES_TABLE: self._newest(tables[_CHANGES_TABLE])}
            )

        self.output.compact(merge_versions, self.max_open_tables)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.output.read_appended(_CHANGES_TABLE))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.key, *self.newest_by)
        ]
        latest_df = df.groupBy(*self.key).agg(
            F.max(F.struct(*self.newest_by, *value_columns)).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*df.columns)
