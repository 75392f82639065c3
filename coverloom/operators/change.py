"""Change detection across years for images and class maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from coverloom.functions.values import is_class_code
from coverloom.operators.joins import LookupTable
from coverloom.operators.metrics import cross_tabulate
from coverloom.operators.neighbourhood import CENTRE, aggregate_neighbourhoods
from coverloom.vocabulary import CELLS_PER_HECTARE

# Default comparison years.
BEFORE, AFTER = 2019, 2024
# A change counts as loss or gain beyond this many standard deviations.
Z_SCORE_THRESHOLD = 2.0


def with_trend(
    changes: DataFrame,
    region_keys: Sequence[str],
    cell_keys: Sequence[str],
    z_threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Add the ``z_score`` of each ``delta`` within its region, and its ``trend``: loss, gain or stable."""
    region_stats = changes.groupBy(*region_keys).agg(
        avg("delta").alias("mean"),
        expr("if(min(delta) < max(delta), stddev_pop(delta), NULL) AS deviation"),
    )
    with_stats = LookupTable.of(region_stats).join(
        changes, region_keys, spread_by=cell_keys
    )
    trend = f"CASE WHEN z_score < -{z_threshold}D THEN 'loss' WHEN z_score > {z_threshold}D THEN 'gain' ELSE 'stable' END"
    return with_stats.selectExpr(
        *changes.columns, "try_divide(delta - mean, deviation) AS z_score"
    ).selectExpr("*", f"{trend} AS trend")


def transition_matrix(transitions: DataFrame, region_col: str) -> DataFrame:
    """Compute cell count, hectares and share of the earlier class per region, ``from_class`` and ``to_class``."""
    matrix = cross_tabulate(
        transitions, [region_col], "from_class", "to_class", "n_cells"
    )
    class_total = F.sum("n_cells").over(Window.partitionBy(region_col, "from_class"))
    return matrix.withColumns(
        {
            "hectares": col("n_cells") / CELLS_PER_HECTARE,
            "from_share": try_divide("n_cells", class_total),
        }
    )


def class_histories(maps: DataFrame) -> DataFrame:
    """Return each distinct sequence of yearly classes with its cell count and change statistics.

    The few map years are pivoted to columns, so cells are grouped by numeric keys and only distinct histories
    are analysed.
    """
    classified = maps.filter(is_class_code("class_code"))
    years = sorted(row.obs_year for row in maps.select("obs_year").distinct().collect())
    code_cols = {year: f"code_{index}" for index, year in enumerate(years)}
    pivot_exprs = [
        expr(f"max(if(obs_year = {year}, class_code, NULL)) AS {name}")
        for year, name in code_cols.items()
    ]
    cells = classified.groupBy("cx", "cy").agg(
        count("*").alias("n_years"), *pivot_exprs
    )
    histories = cells.groupBy("n_years", *code_cols.values()).agg(
        count("*").alias("n_cells")
    )

    entries = array(
        *[
            struct(lit(year), col(name).alias("code"))
            for year, name in code_cols.items()
        ]
    )
    entries = entries.cast("array<struct<obs_year: int, class_code: int>>")
    history = col("history")
    changes = F.filter(
        history,
        lambda entry, index: entry.class_code != get(history, index - 1).class_code,
    )
    formatted_entries = transform(
        history, lambda entry: concat_ws(":", entry.obs_year, entry.class_code)
    )
    return histories.withColumn(
        "history", F.filter(entries, lambda entry: entry.class_code.isNotNull())
    ).select(
        array_join(formatted_entries, ">").alias("trajectory"),
        "n_cells",
        size(changes).alias("n_changes"),
        get(changes, 0).obs_year.alias("first_change_year"),
        (size(changes) >= size(array_distinct(history.class_code))).alias("reverts"),
    )


def gained_cells(
    maps: DataFrame, class_code: int, before_year: int = BEFORE, after_year: int = AFTER
) -> DataFrame:
    """Return the cells that changed from another class to ``class_code``.

    ``earlier_code`` is the previous class; ``adjoins`` is true if any of the eight neighbours had the target
    class in ``before_year``.
    """
    filtered = maps.filter(is_class_code("class_code")).filter(
        f"obs_year = {before_year} OR (obs_year = {after_year} AND class_code = {class_code})"
    )
    cells = aggregate_neighbourhoods(
        filtered.select("obs_year", "cx", "cy", "class_code"),
        [],
        f"max(if({CENTRE} AND obs_year = {before_year}, class_code, NULL)) AS earlier_code",
        f"max(if({CENTRE} AND obs_year = {after_year}, class_code, NULL)) AS class_code",
        f"max(obs_year = {before_year} AND class_code = {class_code}) AS adjoins",
    )
    return cells.filter("earlier_code != class_code")
