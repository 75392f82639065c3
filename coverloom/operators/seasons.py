"""Annual seasonality of a value, such as greenness, in each cell's time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    covar_pop,
    expr,
    hypot,
    lit,
    pmod,
    sin,
    try_divide,
    when,
)

DAYS_PER_YEAR = 365.25
MIN_OBSERVATIONS = 6
# Minimum determinant of the cos/sin covariance matrix, which measures how well observations cover the year:
# 0.25 for evenly spaced days, 0 for only two distinct days.
MIN_SPREAD = 0.01


def fit_annual_harmonic(
    observations: DataFrame,
    cell_keys: Sequence[str],
    value_col: str,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Fit ``level + amplitude * cos(2 * pi * (day_of_year - peak_day) / 365.25)`` per cell by least squares.

    The fit needs only means and covariances, so it is partially aggregated before the shuffle regardless of series
    length. The fitted parameters are null if a cell has too few observations or they all fall in one season.
    """
    angle = col("day_of_year") * (2 * math.pi / DAYS_PER_YEAR)
    terms = observations.select(
        *cell_keys,
        col(value_col).alias("y"),
        cos(angle).alias("cos"),
        sin(angle).alias("sin"),
    )
    covariance_pairs = [
        ("cos", "cos"),
        ("sin", "sin"),
        ("cos", "sin"),
        ("cos", "y"),
        ("sin", "y"),
    ]
    moments = terms.groupBy(*cell_keys).agg(
        count("*").alias("n_values"),
        *[avg(name).alias(f"mean_{name}") for name in ("y", "cos", "sin")],
        *[
            covar_pop(left, right).alias(f"{left}_{right}")
            for left, right in covariance_pairs
        ],
    )
    determinant = expr("cos_cos * sin_sin - cos_sin * cos_sin")
    can_fit = (col("n_values") >= min_observations) & (determinant >= MIN_SPREAD)
    coefficients = moments.withColumns(
        {
            "of_cos": when(
                can_fit,
                try_divide(expr("cos_y * sin_sin - sin_y * cos_sin"), determinant),
            ),
            "of_sin": when(
                can_fit,
                try_divide(expr("sin_y * cos_cos - cos_y * cos_sin"), determinant),
            ),
        }
    )
    peak_angle = pmod(atan2("of_sin", "of_cos"), lit(2 * math.pi))
    return coefficients.select(
        *cell_keys,
        "n_values",
        expr("mean_y - of_cos * mean_cos - of_sin * mean_sin").alias("level"),
        hypot("of_cos", "of_sin").alias("amplitude"),
        (peak_angle * (DAYS_PER_YEAR / (2 * math.pi))).alias("peak_day"),
    )
