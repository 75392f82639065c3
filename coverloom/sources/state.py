"""State tables for streaming and iterative jobs that append at every step but look up only a few keys.

Rows are bucketed and sorted by key, so a step reads only the relevant buckets and skips the row groups of other
keys. Small releases are compacted as they accumulate, so their number grows only logarithmically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverloom.operators.joins import KeyFilter, key_bucket
from coverloom.runtime import run_in_parallel
from coverloom.sources.outputs import Output, Release, get_latest_rows

# Number of releases at the same compaction level that are merged into one.
MERGE_FAN_IN = 4


@dataclass(frozen=True, eq=False)
class StateTable:
    """A state table with an optional integer lookup ``key``. If ``unique_by`` is set, rows are upserted on it."""

    name: str
    key: str | None = None
    unique_by: Sequence[str] = ()

    def write(self, release: Release, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and read back the written rows."""
        if self.key is None:
            release.write(self.name, df.hint("rebalance"))
        else:
            bucketed = df.withColumn("bucket", key_bucket(self.key)).hint(
                "rebalance", "bucket"
            )
            release.write(
                self.name,
                bucketed.sortWithinPartitions("bucket", self.key),
                partition_by=["bucket"],
            )
        return release.read(self.name).drop("bucket")

    def current(self, history: DataFrame) -> DataFrame:
        return (
            get_latest_rows(history, self.unique_by) if self.unique_by else history
        ).drop("release", "bucket")

    def read(self, output: Output, keys: KeyFilter | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys``."""
        history = output.history(self.name)
        return self.current(
            keys.apply(history.filter(col("bucket").isin(keys.buckets)))
            if keys
            else history
        )


def write_tables(release: Release, table_dfs: dict[StateTable, DataFrame]) -> None:
    """Write independent tables in parallel."""
    run_in_parallel(
        release.output.spark,
        [partial(table.write, release, df) for table, df in table_dfs.items()],
    )


def compact_releases(output: Output, tables: Sequence[StateTable]) -> None:
    """Merge the latest ``MERGE_FAN_IN`` releases repeatedly while they share a compaction level.

    ``tables`` must include every table in those releases.
    """
    while True:
        latest = output.releases()[-MERGE_FAN_IN:]
        levels = [release.notes.get("level", 0) for release in latest]
        if len(latest) < MERGE_FAN_IN or len(set(levels)) > 1:
            return
        stored_tables = {name for release in latest for name in release.schemas}
        if missing_tables := stored_tables - {table.name for table in tables}:
            raise ValueError(
                f"Merging would hide the tables {sorted(missing_tables)} of {output.path}"
            )
        first_release = latest[0].replaces or latest[0].number
        histories = {
            table: output.history(table.name)
            for table in tables
            if table.name in stored_tables
        }
        merged = {
            table: table.current(df.filter(f"release >= {first_release}"))
            for table, df in histories.items()
        }
        with output.replace(
            since=first_release, **output.notes() | {"level": levels[0] + 1}
        ) as release:
            write_tables(release, merged)
