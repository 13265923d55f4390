"""Versioned output directories that publish all of a job's tables atomically.

A job writes to a new version directory and then commits it by creating a marker file. Readers see only committed
versions, so a failed job has no visible effect and a rerun replaces the previous output atomically. Nothing is
renamed or deleted, which also makes this safe on object stores. Only one job may write to a directory at a time.

Markers are sharded into nested directories by version number prefix, so finding the latest needs no full listing.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from netsift.runtime import create_local_df, map_concurrently
from netsift.sources import files

MAX_OPEN_VERSIONS = 10

_COMPACTION_TAG_PREFIX = "compacted-from-"
_DIGITS, _DIGITS_PER_FOLDER = 10, 2


@dataclass(frozen=True)
class TableFolder:
    """A directory of Parquet tables, each stored as ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a new table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.table_path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.table_path(name))
            .select(*df.columns)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_manifest(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Write the names and row counts of stored tables to the ``manifest`` table."""
        counts = map_concurrently(self.spark, lambda name: tables[name].count(), tables)
        manifest_df = create_local_df(
            self.spark, counts.items(), "table string, n_rows bigint"
        )
        return self.write("manifest", manifest_df.coalesce(1))


def union_tables(parts: Sequence[TableFolder]) -> dict[str, DataFrame]:
    """Union same-named tables across the given directories and return them keyed by table name."""
    spark, paths_by_table = parts[0].spark, {}
    for part in parts:
        for file_name in files.names_descending(spark, part.table_path("*")):
            paths_by_table.setdefault(file_name.removesuffix(".parquet"), []).append(
                f"{part.path}/{file_name}"
            )
    return {name: spark.read.parquet(*paths) for name, paths in paths_by_table.items()}


def _merge_folders(parts: Sequence[TableFolder], whole: TableFolder) -> None:
    whole.write_all(union_tables(parts))


class OutputFolder:
    """The published versions of one job's output. A version is named ``NUMBER.ATTEMPT.TAG``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _marker_folder(self, prefix: str) -> str:
        starts = range(
            0, min(len(prefix), _DIGITS - _DIGITS_PER_FOLDER), _DIGITS_PER_FOLDER
        )
        return "/".join(
            [
                self.path,
                "published",
                *(prefix[start : start + _DIGITS_PER_FOLDER] for start in starts),
            ]
        )

    def _names(self, upper_bound: float = math.inf, prefix: str = "") -> Iterator[str]:
        """Yield published version names numbered below ``upper_bound`` that start with ``prefix``, newest first."""
        for entry in files.names_descending(
            self.spark, f"{self._marker_folder(prefix)}/[0-9]*"
        ):
            if len(prefix) == _DIGITS - _DIGITS_PER_FOLDER:
                if _parse_version_number(entry) < upper_bound:
                    yield entry
            elif int((prefix + entry).ljust(_DIGITS, "0")) < upper_bound:
                yield from self._names(upper_bound, prefix + entry)

    def _live_names(self, upper_bound: float = math.inf) -> Iterator[str]:
        for name in self._names(upper_bound):
            yield name
            if _first_version_number(name) < _parse_version_number(name):
                yield from self._live_names(_first_version_number(name))
                return

    def _version(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.path}/versions/{name}")

    def versions(self) -> Iterator[TableFolder]:
        """Return the committed versions, newest first, excluding those superseded by compaction."""
        return map(self._version, self._live_names())

    def current(self) -> TableFolder:
        """Return the latest committed version."""
        latest = next(self.versions(), None)
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return latest

    def read_appended(self, name: str) -> DataFrame:
        """Read the table ``name`` across all versions, for jobs that append rather than overwrite."""
        paths = [
            version.table_path(name) for version in self.versions() if version.has(name)
        ]
        if not paths:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.path}"
            )
        return self.spark.read.parquet(*paths)

    def has_tag(self, tag: str) -> bool:
        """Return whether a committed version has this tag. Incremental jobs use this to detect replayed input."""
        attempts = files.names_descending(
            self.spark, f"{self.path}/tags/{_validate_tag(tag)}/[0-9]*"
        )
        return any(
            files.exists(self.spark, f"{self._marker_folder(name)}/{name}")
            for name in attempts
        )

    @contextmanager
    def publish(self, tag: str = "run") -> Iterator[TableFolder]:
        """Yield an empty version directory to write to, and commit it if the block exits without an error."""
        name = f"{_parse_version_number(next(self._names(), '0')) + 1:0{_DIGITS}d}.{uuid.uuid4().hex[:8]}.{_validate_tag(tag)}"
        yield self._version(name)
        files.create_text(self.spark, f"{self.path}/tags/{tag}/{name}", "")
        files.create_text(self.spark, f"{self._marker_folder(name)}/{name}", "")

    def compact(
        self,
        merge_func: Callable[
            [Sequence[TableFolder], TableFolder], None
        ] = _merge_folders,
        max_open: int = MAX_OPEN_VERSIONS,
    ) -> None:
        """Compact the newest appended versions into one with ``merge_func`` if more than ``max_open`` are live.

        An older version is included only once the newer ones span half as many version numbers, which keeps write
        and read amplification logarithmic. Must not run concurrently with any other publish.
        """
        names = list(self._live_names())
        if len(names) <= max_open:
            return
        to_compact = names[:1]
        for name in names[1:]:
            if _parse_version_number(name) - _first_version_number(name) > 2 * (
                _parse_version_number(names[0]) - _parse_version_number(name)
            ):
                break
            to_compact.append(name)
        if len(to_compact) > 1:
            with self.publish(
                f"{_COMPACTION_TAG_PREFIX}{_first_version_number(to_compact[-1])}"
            ) as target:
                merge_func([self._version(name) for name in to_compact], target)


def _parse_version_number(name: str) -> int:
    return int(name.partition(".")[0])


def _first_version_number(name: str) -> int:
    """Return the oldest version number compacted into this version, or its own number if it is not a compaction."""
    tag = name.rpartition(".")[2]
    return (
        int(tag.removeprefix(_COMPACTION_TAG_PREFIX))
        if tag.startswith(_COMPACTION_TAG_PREFIX)
        else _parse_version_number(name)
    )


def _validate_tag(tag: str) -> str:
    if not re.fullmatch(r"[\w-]+", tag):
        raise ValueError(
            f"a tag holds only letters, digits, '-' and '_', unlike {tag!r}"
        )
    return tag
