"""K-means clustering of spectra, with clusters numbered by ascending near-infrared reflectance.

Each step is a single scan with map-side aggregation, so no input rows are shuffled. The only source of randomness
is a seeded hash of each spectrum, so results are independent of row order and partitioning.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from coverloom.operators.sampling import SEED
from coverloom.runtime import create_local_df
from coverloom.vocabulary import BANDS, NIR

SUMMARY_SCHEMA = (
    f"cluster_no int, n_members bigint, {', '.join(f'{band} double' for band in BANDS)}, "
    "n_iterations int, converged boolean"
)
# Round means to this many significant digits, as further digits depend on task completion order.
_ROUNDING_DIGITS = 11

Spectrum = Sequence[float]


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. The fit converges when no centre moves more than ``tolerance``, in reflectance units."""

    max_iterations: int = 300
    tolerance: float = 2e-4
    seed: int = SEED


def _squared_distances_sql(centres: Sequence[Spectrum]) -> str:
    """Build a SQL array expression of the squared distances from a row to each centre."""
    distance_exprs = [
        " + ".join(f"pow({band} - {value!r}D, 2)" for band, value in zip(BANDS, centre))
        for centre in centres
    ]
    return f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"


def _with_nearest_centre(rows: DataFrame, centres: Sequence[Spectrum]) -> DataFrame:
    distances_df = rows.selectExpr(
        "*", f"{_squared_distances_sql(centres)} AS distances"
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return distances_df.withColumn("centre", nearest_index.cast("int")).drop(
        "distances"
    )


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. ``numbers`` maps centre index to cluster number; ``summary`` holds sizes and means."""

    centres: list[Spectrum]
    numbers: list[int | None]
    summary: DataFrame
    converged: bool

    def assign(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's cluster number as ``output_col``. Rows must have all twelve bands."""
        cluster_no = get(lit(self.numbers).cast("array<int>"), col("centre"))
        return (
            _with_nearest_centre(rows, self.centres)
            .withColumn(output_col, cluster_no)
            .drop("centre")
        )


def _add_kmeans_pp_centres(
    spectra: DataFrame, centres: list[Spectrum], n_clusters: int, seed: int
) -> list[Spectrum]:
    """Add centres using k-means++, sampling spectra weighted by squared distance to the nearest existing centre.

    Each spectrum gets an exponentially distributed key with its weight as the rate, and the smallest is selected.
    """
    while len(centres) < n_clusters:
        rate_sql = f"array_min({_squared_distances_sql(centres)})" if centres else "1D"
        uniform = (
            shiftrightunsigned(xxhash64(lit([seed, len(centres)]), *BANDS), 12) + 0.5
        ) / 2.0**52
        candidates = spectra.select(
            try_divide(-log(uniform), expr(rate_sql)).alias("time"), *BANDS
        )
        new_centre = candidates.agg(*[min_by(band, "time") for band in BANDS]).first()
        if new_centre[0] is None:
            break
        centres = [*centres, tuple(new_centre)]
    return centres


def _collect_cluster_stats(
    spectra: DataFrame, centres: Sequence[Spectrum]
) -> list[Row]:
    """Collect the centre index, size and mean spectrum of each non-empty cluster."""
    means = [avg(band).alias(band) for band in BANDS]
    return sorted(
        _with_nearest_centre(spectra, centres)
        .groupBy("centre")
        .agg(count("*"), *means)
        .collect()
    )


def fit_clusters(
    rows: DataFrame, n_clusters: int, settings: ClusterSettings = ClusterSettings()
) -> Clusters:
    """Fit k-means to spectra with no missing bands.

    Produces ``n_clusters`` non-empty clusters, or fewer only if there are not enough distinct spectra.
    Failure to converge within ``max_iterations`` emits a warning and is recorded in the summary.
    """
    spectra, means, n_iterations, converged = rows.select(*BANDS), [], 0, False
    while not converged and n_iterations < max(settings.max_iterations, 1):
        centres = _add_kmeans_pp_centres(spectra, means, n_clusters, settings.seed)
        cluster_stats = _collect_cluster_stats(spectra, centres)
        means = [
            tuple(float(f"{stats[band]:.{_ROUNDING_DIGITS}g}") for band in BANDS)
            for stats in cluster_stats
        ]
        converged = (
            len(means) == len(centres)
            and max(map(math.dist, means, centres), default=0) <= settings.tolerance
        )
        n_iterations += 1
    if not converged:
        warnings.warn(
            f"K-means has not converged after {n_iterations} iterations", stacklevel=2
        )

    cluster_stats.sort(key=lambda stats: (stats[NIR], stats.centre))
    centre_to_cluster = {
        stats.centre: cluster_no for cluster_no, stats in enumerate(cluster_stats)
    }
    summary = [
        (cluster_no, *stats[1:], n_iterations, converged)
        for cluster_no, stats in enumerate(cluster_stats)
    ]
    return Clusters(
        centres,
        [centre_to_cluster.get(index) for index in range(len(centres))],
        create_local_df(rows.sparkSession, summary, SUMMARY_SCHEMA),
        converged,
    )
