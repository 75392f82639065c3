"""Atomic job output on plain Parquet.

A run writes its tables to ``<output>/<table>/release=<n>`` and then a commit marker ``<output>/_releases/<n>.json``.
Readers see only committed releases, so a failed run leaves the previous output intact. A release either appends
to earlier releases or supersedes them from a given release number onwards. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StructType

from coverloom.errors import MissingInputError
from coverloom.runtime import run_in_parallel, new_scratch_dir
from coverloom.sources.files import HadoopDirectory


@dataclass
class Release:
    """The tables of one run or micro-batch. As a context manager, it is published on a clean exit.

    ``replaces`` is the number of the first release that it supersedes, or 0 for an append.
    """

    output: Output
    number: int
    replaces: int
    notes: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.output.path}/{name}/release={self.number}"

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        writer.partitionBy(*partition_by).parquet(self.path(table))
        self.schemas[table] = df.schema.jsonValue()

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables in parallel."""
        run_in_parallel(
            self.output.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table written by this release, whether or not it has been published."""
        return _scan_releases(table, [self]).drop("release")

    def publish(self) -> None:
        marker = json.dumps(
            {"replaces": self.replaces, "notes": self.notes, "schemas": self.schemas}
        )
        self.output.markers.create(f"{self.number}.pending", marker)
        self.output.markers.rename(f"{self.number}.pending", f"{self.number}.json")

    def __enter__(self) -> Release:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()


class Output:
    """The output directory of one job. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("An output path is required.")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.markers = HadoopDirectory(spark, f"{self.path}/_releases")
        self._known: dict[int, Release] = {}
        self._last_started = max(
            (int(name.partition(".")[0]) for name in self.markers.names()), default=0
        )

    @classmethod
    def of_job(cls, spark: SparkSession, path: str | None, job_name: str) -> Output:
        """Return the output at ``path``, or in a new directory under the cluster's shared scratch directory if None."""
        return cls(spark, new_scratch_dir(spark, job_name) if path is None else path)

    def replace(self, since: int = 1, **notes) -> Release:
        """Start a release that supersedes the published releases from number ``since`` onwards (all by default)."""
        return self._begin(since, notes)

    def append(self, **notes) -> Release:
        """Start a release that appends to the published data."""
        return self._begin(0, notes)

    def _last_number(self) -> int:
        while self.markers.exists(f"{self._last_started + 1}.started"):
            self._last_started += 1
        return self._last_started

    def _begin(self, replaces: int, notes: dict) -> Release:
        number = self._last_number() + 1
        self.markers.create(f"{number}.started")
        return Release(self, number, replaces, notes)

    def releases(self) -> list[Release]:
        """Return the active releases (published and not superseded), oldest first."""
        active, number = [], self._last_number()
        while number:
            if number not in self._known and self.markers.exists(f"{number}.json"):
                self._known[number] = Release(
                    self, number, **json.loads(self.markers.read_text(f"{number}.json"))
                )
            if release := self._known.get(number):
                active.append(release)
                number = release.replaces or number
            number -= 1
        return active[::-1]

    def notes(self) -> dict:
        """Merge the metadata of the active releases. Later releases take precedence."""
        return {
            key: value
            for release in self.releases()
            for key, value in release.notes.items()
        }

    def has(self, table: str) -> bool:
        return any(table in release.schemas for release in self.releases())

    def history(self, table: str) -> DataFrame:
        """Read a table across all active releases, including each row's ``release`` number."""
        table_releases = [
            release for release in self.releases() if table in release.schemas
        ]
        if not table_releases:
            raise MissingInputError(
                f"No table {table} has been published in {self.path}"
            )
        return _scan_releases(table, table_releases)

    def read(self, table: str) -> DataFrame:
        return self.history(table).drop("release")

    def read_latest(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read an upserted table, returning the most recently published row for each key."""
        return get_latest_rows(self.history(table), keys)


def get_latest_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [name for name in history.columns if name not in (*keys, "release")]
    return history.groupBy(*keys).agg(
        *[expr(f"max_by({name}, release) AS {name}") for name in value_columns]
    )


def _scan_releases(table: str, releases: Sequence[Release]) -> DataFrame:
    output = releases[-1].output
    schema = StructType.fromJson(releases[-1].schemas[table]).add(
        "release", IntegerType()
    )
    reader = output.spark.read.schema(schema).option(
        "basePath", f"{output.path}/{table}"
    )
    return reader.parquet(*[release.path(table) for release in releases]).selectExpr(
        *schema.names
    )
