"""Build median composites from stacks of observations, and clamp image outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from coverloom.functions.values import count_where
from coverloom.operators.joins import KeyFilter, LookupTable
from coverloom.operators.quantiles import exact_quantiles, image_quantiles
from coverloom.runtime import checkpoint
from coverloom.sources.outputs import Output, Release
from coverloom.sources.state import StateTable
from coverloom.vocabulary import (
    BANDS,
    OBSERVATION_KEY,
    REFLECTANCE_SCALE,
    YEARLY_CELL_KEY,
)

MEDIAN = {"median": 0.5}
# The relative rank error of a cell's approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 500
# Each band is clamped to these two percentiles of its own values.
CLAMP_PERCENTILES = {"p1": 0.01, "p99": 0.99}


def _medians_to_spectra(medians: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    reflectance_exprs = [
        f"{band}_median / {REFLECTANCE_SCALE} AS {band}" for band in BANDS
    ]
    return medians.selectExpr(*cell_keys, "n_rows AS n_clear", *reflectance_exprs)


def median_spectra(
    observations: DataFrame,
    cell_keys: Sequence[str],
    max_depth: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Compute ``n_clear`` and each band's exact median reflectance per cell. Bands are aggregated independently."""
    return _medians_to_spectra(
        exact_quantiles(observations, cell_keys, BANDS, MEDIAN, max_depth, gathered),
        cell_keys,
    )


def median_spectra_with_fallback(
    observations: DataFrame,
    cell_keys: Sequence[str],
    preferred: str,
    max_depth: int | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Compute medians of the ``preferred`` rows; ``n_filled`` counts bands that fall back to the other rows' median."""
    tiers = {f"{band}_first": expr(f"if({preferred}, {band}, NULL)") for band in BANDS}
    tiers |= {
        f"{band}_reserve": expr(f"if({preferred}, NULL, {band})") for band in BANDS
    }
    medians = exact_quantiles(
        observations.withColumns(tiers),
        cell_keys,
        list(tiers),
        MEDIAN,
        max_depth,
        gathered,
    )
    n_filled = count_where("{0}_first_n = 0 AND {0}_reserve_n > 0").alias("n_filled")
    band_exprs = [
        f"coalesce({band}_first_median, {band}_reserve_median) / {REFLECTANCE_SCALE} AS {band}"
        for band in BANDS
    ]
    return medians.select(*cell_keys, n_filled, *map(expr, band_exprs))


def approximate_median_spectra(
    observations: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Approximate ``median_spectra`` with one quantile sketch per cell and band, built map-side and then merged."""
    medians = [
        f"percentile_approx({band}, 0.5, {MEDIAN_ACCURACY}) / {REFLECTANCE_SCALE}D AS {band}"
        for band in BANDS
    ]
    return observations.groupBy(*cell_keys).agg(
        count("*").alias("n_clear"), *map(expr, medians)
    )


def clamp_outliers(
    pixels: DataFrame,
    image: Sequence[str],
    cell_keys: Sequence[str],
    bands: Sequence[str] = BANDS,
) -> DataFrame:
    """Clamp each band of each image to its own exact 1st and 99th percentiles. Nulls are preserved."""
    bounds = image_quantiles(pixels, image, bands, CLAMP_PERCENTILES)
    bounds = bounds.selectExpr(
        *image, *[f"{band}_{name}" for band in bands for name in CLAMP_PERCENTILES]
    )
    clamp_sql = "if({0} IS NULL, {0}, least(greatest({0}, {0}_p1), {0}_p99)) AS {0}"
    with_bounds = LookupTable.of(bounds).join(pixels, image, spread_by=cell_keys)
    return with_bounds.selectExpr(
        *[clamp_sql.format(name) if name in bands else name for name in pixels.columns]
    )


def with_map_tile(cells: DataFrame) -> DataFrame:
    """Add ``tile``, a numeric id for each 256 x 256 square of cells on the degree grid."""
    return cells.selectExpr(
        "*", "shiftleft(bigint(shiftright(gx, 8)), 32) + shiftright(gy, 8) AS tile"
    )


class IncrementalMedianComposite:
    """A yearly median composite that is updated incrementally with new observations.

    A median cannot be updated from its previous value alone, so the clear observations are stored too, sorted by
    map tile. A merge reads only the affected tiles and upserts only the cells with new observations.
    """

    TABLES = OBSERVATIONS, COMPOSITE = StateTable("observations", "tile"), StateTable(
        "composite", None, YEARLY_CELL_KEY
    )

    def __init__(self, output: Output, max_depth: int | None = None):
        self.output = output
        self._depth_bound = max_depth

    def merge(self, clear_observations: DataFrame, release: Release) -> None:
        """Merge deduplicated clear observations that have an ``obs_year``. Rows already stored are skipped."""
        new_rows = with_map_tile(
            clear_observations.selectExpr("obs_year", *OBSERVATION_KEY, *BANDS)
        )
        existing_rows = new_rows.filter("false")
        if self.output.has("observations"):
            new_rows = checkpoint(new_rows)
            existing_rows = self.OBSERVATIONS.read(
                self.output, KeyFilter.of(new_rows, "tile")
            )
            new_rows = new_rows.join(
                existing_rows.hint("merge"), list(OBSERVATION_KEY), "anti"
            )

        new_rows = self.OBSERVATIONS.write(release, new_rows).withColumn(
            "fresh", lit(1)
        )
        combined = new_rows.unionByName(existing_rows, allowMissingColumns=True)
        medians = exact_quantiles(
            combined, YEARLY_CELL_KEY, [*BANDS, "fresh"], MEDIAN, self._depth_bound
        )
        self.COMPOSITE.write(
            release, _medians_to_spectra(medians.filter("fresh_n > 0"), YEARLY_CELL_KEY)
        )

    def read(self) -> DataFrame:
        return self.COMPOSITE.read(self.output)
