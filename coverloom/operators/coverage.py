"""Clear-imagery coverage statistics by cell, month and cloud threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    date_format,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    stack,
    zip_with,
)

from coverloom.runtime import create_local_df
from coverloom.vocabulary import YEARLY_CELL_KEY

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _cell_id() -> Column:
    """Encode degree-grid coordinates as a unique 64-bit cell ID."""
    return shiftleft(col("gx").cast("long"), 32) + col("gy")


def summarize_clear_observations(observations: DataFrame) -> DataFrame:
    """Return total and clear counts, first and last clear dates, and the longest gap for each year and cell.

    ``clear_on`` is the observation date, or null if the observation is not clear. The collected date set is
    bounded by the number of days in a year, regardless of how many observations a cell has.
    """
    cell_stats = observations.groupBy(*YEARLY_CELL_KEY).agg(
        count("*").alias("n_seen"),
        count("clear_on").alias("n_clear"),
        sort_array(collect_set("clear_on")).alias("days"),
    )
    gaps = zip_with(
        "days",
        F.slice("days", 2, size("days")),
        lambda date, next_date: datediff(next_date, date),
    )
    return cell_stats.select(
        *YEARLY_CELL_KEY,
        "n_seen",
        "n_clear",
        array_min("days").alias("first_clear"),
        array_max("days").alias("last_clear"),
        array_max(gaps).alias("longest_gap_days"),
    )


def count_passing_by_threshold(
    observations: DataFrame, years: Sequence[int], thresholds: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count passing rows, scenes and cells per year and (``cloud_limit``, ``score_pct``) pair, including zeros.

    All threshold pairs are pre-aggregated together by scene and by cell, which gives exact distinct counts
    from a single scan of the observations.
    """
    unit_cols = stack(lit(2), lit(True), col("scene_id"), lit(False), _cell_id()).alias(
        "is_scene", "unit"
    )
    passing_aggs = [
        expr(
            f"count_if(cloudy_pct < {cloud_limit} AND cs_cdf >= {score_pct / 100}D) AS rows_{i}"
        )
        for i, (cloud_limit, score_pct) in enumerate(thresholds)
    ]
    unit_counts = (
        observations.select("*", unit_cols)
        .groupBy("obs_year", "is_scene", "unit")
        .agg(*passing_aggs)
    )

    threshold_aggs = [
        expr(f"""struct({cloud_limit} AS cloud_limit, {score_pct} AS score_pct,
                       coalesce(sum(if(is_scene, rows_{i}, 0)), 0) AS n_rows,
                       count_if(is_scene AND rows_{i} > 0) AS n_scenes,
                       count_if(NOT is_scene AND rows_{i} > 0) AS n_cells)""")
        for i, (cloud_limit, score_pct) in enumerate(thresholds)
    ]
    years_df = create_local_df(
        observations.sparkSession, [(year,) for year in years], "obs_year int"
    )
    by_year = unit_counts.unionByName(years_df, allowMissingColumns=True).groupBy(
        "obs_year"
    )
    return by_year.agg(array(*threshold_aggs).alias("counts")).select(
        "obs_year", inline("counts")
    )


def estimate_distinct_cells(observations: DataFrame) -> DataFrame:
    """Estimate distinct cells per ``time_span`` (each month, each year and 'all') by merging monthly HLL sketches."""
    sketches = observations.groupBy("month_start").agg(
        hll_sketch_agg(_cell_id(), HLL_LG_CONFIG_K).alias("cells")
    )
    spans = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    by_span = sketches.select(explode(spans).alias("time_span"), "cells").groupBy(
        "time_span"
    )
    return by_span.agg(hll_sketch_estimate(hll_union_agg("cells")).alias("n_cells"))
