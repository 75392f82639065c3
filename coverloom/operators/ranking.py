"""Compute running totals and ranks without sorting a whole group in one task.

Each group is range-partitioned into slices. Each slice is processed independently, then offset by the total of the
preceding slices. Only those totals, whose number is bounded by the partition count, are collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from coverloom.runtime import checkpoint, create_local_df, get_shuffle_partitions

SLICES_PER_PARTITION = 8


def _compute_slice_offsets(slice_totals: Iterable[Row]) -> Iterator[tuple]:
    """Convert (slice, *group, totals) rows to (slice, *group, offsets) using an exclusive prefix sum per group."""
    running_totals: dict[tuple, list[int]] = {}
    for slice_no, *group, totals in sorted(slice_totals, key=lambda row: row[0]):
        offsets = running_totals.get(tuple(group), [0] * len(totals))
        yield slice_no, *group, offsets
        running_totals[tuple(group)] = [
            offset + total for offset, total in zip(offsets, totals)
        ]


def with_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    **sum_exprs: Column,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each integer expression in ``sum_exprs``.

    ``sort_keys`` must be unique within a group. Group keys and summed values must not be null.
    """
    spark = df.sparkSession
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(spark), *group_keys, *sort_keys
    )
    sliced = checkpoint(
        partitioned.withColumns({"slice": spark_partition_id(), **sum_exprs})
    )

    # Only the first and last group of a slice can span multiple slices.
    totals = sliced.groupBy("slice", *group_keys).agg(
        array(*map(F.sum, sum_exprs)).alias("offsets")
    )
    entry = struct(*totals.columns)
    boundary_totals = totals.groupBy("slice").agg(
        array_distinct(array(F.min(entry), F.max(entry))).alias("ends")
    )
    offsets = create_local_df(
        spark,
        _compute_slice_offsets(boundary_totals.select(inline("ends")).collect()),
        totals.schema,
    )

    running_window = (
        Window.partitionBy("slice", *group_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (coalesce(get("offsets", i), lit(0)) + F.sum(name).over(running_window)).alias(
            name
        )
        for i, name in enumerate(sum_exprs)
    ]
    return sliced.join(broadcast(offsets), ["slice", *group_keys], "left").select(
        *df.columns, *running_totals
    )


class StratifiedRandomOrder:
    """A seeded random ordering of rows within each of a small number of strata, such as land-cover classes.

    Rows are ordered by a hash of the seed and the row key. The order is therefore deterministic regardless of
    input order or partitioning, and a retried task samples the same rows.
    """

    def __init__(self, df: DataFrame, stratum_col: str, key: Sequence[str], seed: str):
        slice_bits = (
            SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        ).bit_length()
        row_hash = xxhash64(lit(seed), *key)
        self._stratum = stratum_col
        self._key = key
        self._columns = df.columns
        self._rows = df.withColumns(
            {"lot": row_hash, "slice": shiftright(row_hash, 64 - slice_bits)}
        )

        totals = self._rows.groupBy("slice", stratum_col).agg(
            array(count("*")).alias("offsets")
        )
        slice_sizes = totals.collect()
        self._slices = list(_compute_slice_offsets(slice_sizes))
        self._slice_schema = totals.schema
        self.sizes: Counter = Counter()
        for _, stratum, (size,) in slice_sizes:
            self.sizes[stratum] += size

    def ranked(self, rank_col: str, first: int | None = None) -> DataFrame:
        """Add each row's one-based rank within its stratum, optionally keeping only ranks up to ``first``.

        Slices that start beyond ``first`` are filtered out at read time, before any shuffle.
        """
        df, slices = self._rows, self._slices
        if first is not None:
            slices = [
                (slice_no, stratum, offset)
                for slice_no, stratum, offset in slices
                if offset[0] < first
            ]
            df = df.filter(
                col("slice") <= max((slice_no for slice_no, _, _ in slices), default=0)
            )
        offsets = create_local_df(df.sparkSession, slices, self._slice_schema)
        slice_window = Window.partitionBy("slice", self._stratum).orderBy(
            "lot", *self._key
        )
        rank = col("offsets")[0] + row_number().over(slice_window)
        ranked_df = df.join(broadcast(offsets), ["slice", self._stratum])
        ranked_df = ranked_df.select(*self._columns, rank.alias(rank_col))
        return ranked_df if first is None else ranked_df.filter(col(rank_col) <= first)
