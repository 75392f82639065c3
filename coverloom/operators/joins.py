"""Utilities for joining very large pixel tables to smaller tables that still grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from coverloom.runtime import checkpoint, get_shuffle_partitions

# A table is broadcast only if its file size or row count is within these thresholds.
BROADCAST_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000
# Tables too large to broadcast use one salt per PARTITIONS_PER_SALT shuffle partitions, and at least MIN_SALTS.
PARTITIONS_PER_SALT = 32
MIN_SALTS = 16
# Maximum IN-list length pushed down to a file scan. Larger key sets are pushed down as PUSHDOWN_RANGES ranges.
# Each range adds about 150 bytes to the scan's generated method; the JVM won't JIT-compile methods over 8,000 bytes.
PUSHDOWN_KEYS = 5_000
PUSHDOWN_RANGES = 4
# Bucket count for tables looked up by key. A prime distributes regularly spaced IDs evenly.
KEY_BUCKETS = 31
# Skewed keys are split into chunks of a quarter of a partition, with a minimum target size of MIN_SHARE_ROWS.
SHARES_PER_PARTITION = 4
MIN_SHARE_ROWS = 100


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within ``BROADCAST_BYTES``. Not valid after an explode."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= BROADCAST_BYTES
    )


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with a flag indicating whether it can be broadcast."""

    table: DataFrame
    broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Create a lookup from the size estimate, falling back to a count. For tables no larger than their files."""
        return cls(table, True) if is_small(table) else cls.counted(table)

    @classmethod
    def counted(cls, table: DataFrame, weight: str = "1") -> LookupTable:
        """Checkpoint a table of unknown size and measure it, counting each row as ``weight`` rows."""
        table = checkpoint(table)
        return cls.of_size(
            table, table.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
        )

    @classmethod
    def of_size(cls, table: DataFrame, n_rows: int) -> LookupTable:
        return cls(table, n_rows <= BROADCAST_ROWS)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to the lookup table (inner, left, semi or anti).

        If the table is not broadcast, rows are salted on the ``spread_by`` columns to distribute a skewed scene
        or image across many tasks. Omit ``spread_by`` when the join key cannot be skewed.
        """
        if self.broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        if not spread_by:
            return df.join(self.table.hint("merge"), list(on), how)
        n_salts = max(
            MIN_SALTS, get_shuffle_partitions(df.sparkSession) // PARTITIONS_PER_SALT
        )
        salted = df.withColumn("salt", pmod(F.hash(*spread_by), lit(n_salts)))
        replicated = self.table.withColumn(
            "salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` whose ``n_rows`` column holds the row count of ``df`` per ``key``.

    Only keys exceeding the target chunk size are salted, in proportion to their counts, so replication is minimal.
    There are at most ``SHARES_PER_PARTITION`` such keys per partition, which bounds the size of their broadcast.
    """
    key = [key] if isinstance(key, str) else key
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    chunk_size = max(
        MIN_SHARE_ROWS,
        total_rows // (SHARES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    salt = unique_column_name("salt", df, lookup)
    hot_keys = (
        lookup.filter(col("n_rows") > chunk_size)
        .groupBy(key)
        .agg(ceil(F.sum("n_rows") / chunk_size).alias(salt))
    )
    df, lookup = (
        side.join(F.broadcast(hot_keys), key, "left") for side in (df, lookup)
    )
    n_salts = coalesce(salt, lit(1))
    salted = df.withColumn(salt, pmod(xxhash64(*spread_by), n_salts))
    replicated = lookup.withColumn(salt, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*key, salt], how).drop(salt)


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name += "_"
    return name


def key_bucket(column: str) -> Column:
    return pmod(column, lit(KEY_BUCKETS)).cast("int")


@dataclass(frozen=True)
class KeyFilter:
    """Filters stored tables to the integer keys present in a batch.

    ``condition`` is pushed down to the scan to skip irrelevant row groups. Small key sets use an IN list. Large
    ones use ranges split at the widest gaps, followed by a semi join with ``keys`` to remove false positives.
    ``buckets`` lists the buckets that contain the keys.
    """

    column: str
    condition: str
    buckets: list[int]
    keys: LookupTable | None = None

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> KeyFilter:
        keys = batch.select(column).distinct()
        values = [
            row[0] for row in keys.orderBy(column).limit(PUSHDOWN_KEYS + 1).collect()
        ]
        if len(values) <= PUSHDOWN_KEYS:
            in_predicate = (
                f"{column} IN ({', '.join(f'{value}L' for value in values)})"
                if values
                else "false"
            )
            return cls(
                column, in_predicate, sorted({value % KEY_BUCKETS for value in values})
            )

        partitioned = keys.repartitionByRange(
            get_shuffle_partitions(batch.sparkSession), column
        )
        sliced = checkpoint(partitioned.withColumn("slice", spark_partition_id()))
        aggregates = (
            F.min(column),
            F.max(column),
            count("*"),
            collect_set(key_bucket(column)),
        )
        _, min_keys, max_keys, counts, buckets = zip(
            *sorted(sliced.groupBy("slice").agg(*aggregates).collect())
        )
        lagged = sliced.select(
            lag(column)
            .over(Window.partitionBy("slice").orderBy(column))
            .alias("before"),
            column,
        )
        gaps_by_width = lagged.dropna().orderBy(
            col("before").cast("double") - col(column), column
        )
        gaps = [
            *map(tuple, gaps_by_width.take(PUSHDOWN_RANGES - 1)),
            *zip(max_keys, min_keys[1:]),
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : PUSHDOWN_RANGES - 1
        ]
        bounds = sorted(
            [
                min_keys[0],
                *[bound for gap in widest_gaps for bound in gap],
                max_keys[-1],
            ]
        )
        ranges = " OR ".join(
            f"{column} >= {lo}L AND {column} <= {hi}L"
            for lo, hi in zip(bounds[::2], bounds[1::2])
        )
        return cls(
            column,
            ranges,
            sorted(set().union(*buckets)),
            LookupTable.of_size(sliced.select(column), sum(counts)),
        )

    def apply(self, table: DataFrame) -> DataFrame:
        filtered = table.filter(self.condition)
        # Stored tables list their key columns first, so salting on them distributes a skewed scene or file.
        return (
            self.keys.join(filtered, [self.column], "semi", spread_by=table.columns[:3])
            if self.keys
            else filtered
        )
