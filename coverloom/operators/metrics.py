"""Confusion matrices and the accuracy metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from coverloom.functions.values import class_name
from coverloom.vocabulary import CLASSES

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def cross_tabulate(
    df: DataFrame,
    group_cols: Sequence[str],
    first_col: str = "actual",
    second_col: str = "predicted",
    count_col: str = "n_samples",
    classes: Sequence[str] = CLASSES,
    weight: str = "1L",
) -> DataFrame:
    """Cross-tabulate two class code columns, weighting each row by ``weight``.

    Each group with a valid pair gets all pairs of class *names*, including zeros. Rows with a null code are ignored.
    """
    n = len(classes)
    counts_sql = ", ".join(
        f"sum(if(pair = {pair}, weight, 0L))" for pair in range(n * n)
    )
    paired = df.selectExpr(
        *group_cols, f"{first_col} * {n} + {second_col} AS pair", f"{weight} AS weight"
    )
    # Filter after aggregating: a filter on the codes would turn an outer join in ``df`` into an inner join.
    table = paired.groupBy(*group_cols).agg(
        expr(f"array({counts_sql}) AS counts"), count("pair").alias("n_pairs")
    )
    if group_cols:
        table = table.filter("n_pairs > 0")
    return table.select(
        *group_cols, posexplode("counts").alias("pair", count_col)
    ).select(
        *group_cols,
        class_name(expr(f"int(pair DIV {n})"), classes).alias(first_col),
        class_name(expr(f"pair % {n}"), classes).alias(second_col),
        coalesce(count_col, lit(0)).alias(count_col),
    )


def _per_class_counts(matrix: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``support``, ``n_predicted`` and ``n_correct`` for each class that occurs in a confusion matrix."""
    unpivot_sql = """stack(2, actual, n_samples, 0L, if(actual = predicted, n_samples, 0L),
                             predicted, 0L, n_samples, 0L) AS (entry, support, n_predicted, n_correct)"""
    sums = [F.sum(name).alias(name) for name in ("support", "n_predicted", "n_correct")]
    return (
        matrix.filter("n_samples > 0")
        .selectExpr(*group_cols, unpivot_sql)
        .groupBy(*group_cols, "entry")
        .agg(*sums)
    )


def accuracy(matrix: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and balanced accuracy (mean recall over observed classes) from a confusion matrix."""
    metrics = (
        "sum(support) AS n_samples",
        "sum(n_correct) AS n_correct",
        "try_divide(sum(n_correct), sum(support)) AS accuracy",
        "avg(try_divide(n_correct, support)) AS balanced_accuracy",
    )
    return (
        _per_class_counts(matrix, group_cols)
        .groupBy(*group_cols)
        .agg(*map(expr, metrics))
    )


def class_report(matrix: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages. Zero division gives 0."""
    scores = {
        "precision_score": "try_divide(n_correct, n_predicted)",
        "recall_score": "try_divide(n_correct, support)",
        "f1_score": "2 * n_correct / (n_predicted + support)",
    }
    # Each class contributes to its own row and to both averages, so a single aggregation computes them all.
    contributions = _per_class_counts(matrix, group_cols).selectExpr(
        *group_cols,
        "support",
        *[f"coalesce({score}, 0D) AS {name}" for name, score in scores.items()],
        "stack(3, entry, 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)",
    )
    means = [expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in scores]
    return contributions.groupBy(*group_cols, "entry").agg(
        *means, F.sum("support").alias("support")
    )


def estimate_adjusted_areas(
    matrix: DataFrame, mapped_areas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``mapped_hectares`` and error-adjusted ``estimated_hectares`` for each class.

    ``mapped_areas`` holds the ``hectares`` of each ``predicted`` class. That area is allocated to the actual classes
    according to its sample proportions (Olofsson et al. 2014, "Good practices for estimating area and
    assessing accuracy of land change"). A mapped class without samples is assumed correct. ``margin_hectares`` is
    the half-width of the 95% confidence interval, or null if any mapped class has fewer than two samples.
    """
    n_stratum, share, hectares = map(col, ("n_stratum", "share", "hectares"))
    is_correct = (col("actual") == col("predicted")).cast("double")
    # The same window counts a stratum's samples and propagates its area to each row, avoiding a broadcast join.
    stratum = Window.partitionBy(*group_cols, "predicted")
    strata = (
        matrix.unionByName(mapped_areas, allowMissingColumns=True)
        .withColumns(
            {
                "n_stratum": F.sum("n_samples").over(stratum),
                "hectares": F.sum(hectares).over(stratum),
            }
        )
        .dropna(subset=["actual", "hectares"])
        .withColumn("share", coalesce(try_divide("n_samples", n_stratum), is_correct))
    )
    variance = F.sum(
        try_divide(hectares * hectares * share * (1 - share), n_stratum - 1)
    )
    return strata.groupBy(*group_cols, col("actual").alias("class_name")).agg(
        F.sum(hectares * is_correct).alias("mapped_hectares"),
        F.sum(hectares * share).alias("estimated_hectares"),
        when(F.min(n_stratum) >= 2, Z_95 * sqrt(variance)).alias("margin_hectares"),
    )
