"""Select, append, pivot and unpivot the bands of pixel tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from coverloom.functions.spectral import INDEX_BANDS, INDICES, spectral_index
from coverloom.functions.values import count_where
from coverloom.sources.tables import require_columns
from coverloom.vocabulary import BANDS


def select_bands(
    pixels: DataFrame, keys: Sequence[str], bands: Sequence[str] = BANDS
) -> DataFrame:
    require_columns(pixels, bands, "the band selection")
    return pixels.selectExpr(*keys, *bands)


def append_bands(
    pixels: DataFrame, bands: Mapping[str, Column], replace: bool = False
) -> DataFrame:
    """Add band columns. Unless ``replace`` is set, conflicting names get the first unused suffix ``_1``, ``_2``, ..."""
    new_cols: dict[str, Column] = {}
    for band, expr in bands.items():
        name, suffix = band, 0
        while not replace and (name in pixels.columns or name in new_cols):
            suffix += 1
            name = f"{band}_{suffix}"
        new_cols[name] = expr
    return pixels.withColumns(new_cols)


def with_indices(pixels: DataFrame) -> DataFrame:
    """Append NDVI, SAVI, MNDWI, NDBI and BSI to reflectance pixels."""
    require_columns(pixels, INDEX_BANDS, "the spectral indices")
    return append_bands(pixels, {name: spectral_index(name) for name in INDICES})


def with_validity(pixels: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Add ``n_missing``, ``n_not_positive`` and ``is_valid``, which is true if all bands are above zero."""
    with_counts = pixels.withColumns(
        {
            "n_missing": count_where("nanvl({0}, NULL) IS NULL", bands),
            "n_not_positive": count_where("{0} <= 0", bands),
        }
    )
    return with_counts.withColumn("is_valid", F.expr("n_missing + n_not_positive = 0"))


def band_number(name_sql: str, bands: Sequence[str] = BANDS) -> Column:
    """Return the 1-based position of a band name (a SQL expression) in the upper-cased ``bands``, or 0 if absent."""
    return array_position(lit([band.upper() for band in bands]), F.expr(name_sql)).cast(
        "int"
    )


def band_pivot_columns(
    value: str = "cell_value", bands: Sequence[str] = BANDS, suffix: str = ""
) -> list[Column]:
    """Build aggregates that pivot a pixel's rows on the 1-based ``band`` number into one column per band."""
    return [
        F.expr(f"max(if(band = {number}, {value}, NULL)) AS {band}{suffix}")
        for number, band in enumerate(bands, start=1)
    ]


def unpivot_bands(df: DataFrame, keys: Sequence[str], **metrics: str) -> DataFrame:
    """Unpivot per-band columns into rows with a ``band_name``. In each metric's SQL, ``{0}`` stands for the band."""
    template = (
        "struct('{0}' AS band_name, "
        + ", ".join(f"{sql} AS {name}" for name, sql in metrics.items())
        + ")"
    )
    return df.selectExpr(
        *keys, f"inline(array({', '.join(map(template.format, BANDS))}))"
    )


def pivot_years(
    pixels: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    years: Mapping[str, int],
) -> DataFrame:
    """Pivot to ``<column>_<name>`` for each named year, keeping only ``keys`` that have a row in all ``years``.

    Uses a single aggregation instead of a self-join, so the table is scanned once.
    """
    pivot_exprs = [
        F.expr(f"max(if(obs_year = {year}, {column}, NULL)) AS {column}_{name}")
        for name, year in years.items()
        for column in columns
    ]
    grouped = pixels.filter(col("obs_year").isin(*years.values())).groupBy(*keys)
    pivoted = grouped.agg(count("*").alias("n_years"), *pivot_exprs)
    return pivoted.filter(col("n_years") == len(years)).drop("n_years")
