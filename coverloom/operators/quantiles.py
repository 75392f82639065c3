"""Compute per-group quantiles for groups of any size.

For exact quantiles, groups of at most ``SORT_LIMIT`` rows are sorted in a single task. Larger groups stay
distributed: one pass builds a histogram to locate the bin containing each target rank, and a second ranks only the
distinct values in those bins. That ranking is also distributed, so no task is overloaded even when all of a group's
values fall in one bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    sign,
    spark_partition_id,
    when,
)

from coverloom.operators.joins import LookupTable
from coverloom.operators.ranking import with_running_totals
from coverloom.runtime import checkpoint

SORT_LIMIT = 32_768
# Each image is sorted in one task if the total pixel count across all images is at most this multiple of ``SORT_LIMIT``.
SORTED_IMAGES = 8
# Bin width is about 0.4% of the value, and constant below ``EVEN_BINS_BELOW`` in magnitude. Reflectances span
# roughly 2,000 bins, and the full range of doubles fewer than 400,000.
BIN_GROWTH = 1 / 256
EVEN_BINS_BELOW = 1e-3

# KLL sketches of this size have a rank error below 0.03% with 99% confidence, and practically never reach 0.1%.
SKETCH_SIZE = 12_800
# Pre-merge each group's sketches across this many tasks, so no task receives a sketch from every input partition.
SKETCH_MERGERS = 256


@dataclass(frozen=True)
class LargeGroups:
    """Groups with more than ``limit`` rows, too large to sort in one task. ``sizes`` holds their keys and ``n_rows``."""

    sizes: DataFrame
    limit: int
    count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> LargeGroups:
        sizes = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
        large_groups = checkpoint(sizes.filter(col("n_rows") > SORT_LIMIT))
        return cls(large_groups, SORT_LIMIT, large_groups.count())

    def split(
        self, rows: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the input into (small-group rows, large-group rows)."""
        keys = self.sizes.drop("n_rows")
        lookup = LookupTable.of_size(keys, self.count)
        return lookup.join(rows, keys.columns, "anti", spread_by), lookup.join(
            rows, keys.columns, "semi", spread_by
        )


def can_sort_in_one_task(max_group_size: int) -> bool:
    """Return whether a group of up to ``max_group_size`` rows can be sorted in a single task."""
    return max_group_size <= SORT_LIMIT


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    max_group_size: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Compute exact quantiles of the non-null values, interpolating linearly at position p * (n - 1).

    Returns one row per group with ``n_rows`` and, for each column, the non-null count ``<column>_n`` and one
    ``<column>_<name>`` per entry of ``quantiles``. Keys must not be null and values must not be NaN.
    A ``max_group_size`` within ``SORT_LIMIT`` skips counting rows per group. A larger one implies multiple
    passes, so the input is checkpointed to avoid recomputation. With a bound within the limit, set ``gathered``
    to skip the shuffle if the input is already partitioned by a subset of the keys.
    """
    if max_group_size is not None:
        if can_sort_in_one_task(max_group_size):
            return _quantiles_by_sorting(rows, keys, columns, quantiles, gathered)
        rows = checkpoint(rows.select(*keys, *columns))
    large_groups = LargeGroups.of(rows, keys)
    if large_groups.count == 0:
        return _quantiles_by_sorting(rows, keys, columns, quantiles)

    # Two columns are enough for salting. Each derived column doubles the constraints that Catalyst infers.
    small_rows, large_rows = large_groups.split(rows, spread_by=columns[:2])
    large_quantiles = _quantiles_by_selection(large_rows, keys, columns, quantiles)
    return _quantiles_by_sorting(small_rows, keys, columns, quantiles).unionByName(
        large_quantiles
    )


def image_quantiles(
    pixels: DataFrame,
    image: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the same result as ``exact_quantiles`` for typically large groups, in two passes over stored pixels.

    Per-image row counts are skipped. Only the total count is needed, which is available from the file footers.
    """
    fits_one_task = pixels.count() <= SORTED_IMAGES * SORT_LIMIT
    return (_quantiles_by_sorting if fits_one_task else _quantiles_by_selection)(
        pixels, image, columns, quantiles
    )


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate ``<column>_<name>`` in a single pass, for a few very large groups. ``<column>_n`` is exact."""
    partial_sketches = (
        rows.withColumn("merger", spark_partition_id() % SKETCH_MERGERS)
        .groupBy(*keys, "merger")
        .agg(
            *[kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in columns]
        )
    )
    merge_exprs = [
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in columns
    ]
    sketches = partial_sketches.groupBy(*keys).agg(*merge_exprs)
    output_exprs = {}
    for name in columns:
        output_exprs[f"{name}_n"] = n_values = kll_sketch_get_n_double(name)
        for label, probability in quantiles.items():
            estimate = kll_sketch_get_quantile_double(name, lit(probability))
            output_exprs[f"{name}_{label}"] = when(n_values > 0, estimate)
    return sketches.withColumns(output_exprs).drop(*columns)


def _interpolation_sql(position: str, lower: str, upper: str) -> str:
    return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"


def _quantiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    gathered: bool = False,
) -> DataFrame:
    sorted_arrays = [
        expr(f"sort_array(collect_list({name})) AS {name}") for name in columns
    ]
    output_exprs = []
    for name in columns:
        output_exprs.append(f"bigint(size({name})) AS {name}_n")
        for label, probability in quantiles.items():
            position = f"({probability}D * (size({name}) - 1))"
            lower, upper = (
                f"get({name}, int({round_fn}({position})))"
                for round_fn in ("floor", "ceil")
            )
            output_exprs.append(
                f"{_interpolation_sql(position, lower, upper)} AS {name}_{label}"
            )
    # Partial aggregation does not help collect_list, and serialising many short lists costs five times the other work.
    rows = rows if gathered else rows.repartition(*keys)
    # The aggregation sorts fastest on its first key, so put the most granular key first.
    aggregated = rows.groupBy(*reversed(keys)).agg(
        F.count("*").alias("n_rows"), *sorted_arrays
    )
    return aggregated.selectExpr(*keys, "n_rows", *output_exprs)


def _histogram_bin(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing bin index, without needing the value range."""
    return floor(sign(value) * log1p(F.abs(value) / EVEN_BINS_BELOW) / BIN_GROWTH)


def _locate_target_ranks(
    values: DataFrame, series_keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the ``bin`` and zero-based ``rank_in_bin`` of the two values that bracket each quantile of each series.

    Nulls have their own bin, so the histogram also gives ``n_rows``. That bin is the placeholder for an all-null series.
    """
    series_window = Window.partitionBy(*series_keys)
    position = col("position")
    probabilities = map_from_arrays(lit(list(quantiles)), lit(list(quantiles.values())))
    totals = {
        "n": F.sum("in_bin").over(series_window),
        "n_rows": F.sum("n_rows").over(series_window),
    }
    return (
        values.groupBy(*series_keys, "bin")
        .agg(F.count("value").alias("in_bin"), F.count("*").alias("n_rows"))
        .withColumns(
            {
                **totals,
                "through_bin": F.sum("in_bin").over(series_window.orderBy("bin")),
            }
        )
        .select("*", explode(probabilities).alias("quantile", "probability"))
        .withColumn("position", col("probability") * (col("n") - 1))
        .withColumn("rank", explode(array(floor(position), ceil(position))))
        .withColumn("rank_in_bin", expr("rank - (through_bin - in_bin)"))
        .filter("n = 0 OR rank_in_bin BETWEEN 0 AND in_bin - 1")
        .select(
            *series_keys, "bin", "rank_in_bin", "quantile", "position", "n", "n_rows"
        )
    )


def _quantiles_by_selection(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    series_keys = [*keys, "column_no"]
    bin_keys = [*keys, "column_no", "bin"]
    as_doubles = array(*[col(name).cast("double") for name in columns])
    values = rows.select(*keys, posexplode(as_doubles).alias("column_no", "value"))
    values = values.withColumn("bin", _histogram_bin(col("value")))
    target_ranks = LookupTable.counted(
        _locate_target_ranks(values, series_keys, quantiles)
    )

    candidates = target_ranks.join(values, bin_keys, "semi", spread_by=["value"])
    value_counts = candidates.groupBy(*bin_keys, "value").agg(
        F.count("*").alias("n_equal")
    )
    ranked = with_running_totals(
        value_counts, bin_keys, ["value"], through=col("n_equal")
    )
    quantile_values = (
        target_ranks.join(ranked, bin_keys, spread_by=["value"])
        .filter("rank_in_bin BETWEEN through - n_equal AND through - 1")
        .groupBy(*series_keys, "quantile", "position", "n", "n_rows")
        .agg(
            expr(
                f"{_interpolation_sql('position', 'min(value)', 'max(value)')} AS value"
            )
        )
        .unionByName(
            target_ranks.table.filter("n = 0").drop("bin", "rank_in_bin"),
            allowMissingColumns=True,
        )
    )

    output_exprs = ["max(n_rows) AS n_rows"]
    for column_no, name in enumerate(columns):
        output_exprs.append(
            f"max(n) FILTER (WHERE column_no = {column_no}) AS {name}_n"
        )
        output_exprs += [
            f"max(value) FILTER (WHERE column_no = {column_no} AND quantile = '{label}') AS {name}_{label}"
            for label in quantiles
        ]
    return quantile_values.groupBy(*keys).agg(*map(expr, output_exprs))
