"""Jobs that process prepared yearly images: feature engineering, statistics, gap filling and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverloom.functions.projection import LONLAT, WEB_MERCATOR, with_projected
from coverloom.functions.spectral import INDICES, spectral_index
from coverloom.functions.values import count_where, nan_to_null
from coverloom.operators.bands import (
    unpivot_bands,
    pivot_years,
    with_indices,
    with_validity,
)
from coverloom.operators.blocks import pack_blocks
from coverloom.operators.change import AFTER, BEFORE, with_trend
from coverloom.operators.composite import CLAMP_PERCENTILES, clamp_outliers
from coverloom.operators.fill import fill_gaps
from coverloom.operators.neighbourhood import sobel_gradient, texture
from coverloom.operators.quantiles import approximate_quantiles, image_quantiles
from coverloom.operators.sampling import filter_usable_samples
from coverloom.operators.scaling import Scaler
from coverloom.sources.images import MAX_PIXELS, ImageSet
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table
from coverloom.vocabulary import BANDS, IMAGE_KEY, IMAGE_PIXEL_KEY, METRE_GRID, NIR

__all__ = [
    "spectral_indices",
    "valid_pixel_mask",
    "pixel_coordinates",
    "band_percentiles",
    "approx_band_percentiles",
    "percentile_clamp",
    "feature_scaling",
    "focal_texture",
    "edge_strength",
    "index_change",
    "nodata_fill",
    "image_block_export",
]


def read_images(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Read the image pixels, converting NaN to null."""
    return read_table(spark, data_dir, "image_pixels").select(
        *IMAGE_PIXEL_KEY, *nan_to_null()
    )


def spectral_indices(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Append NDVI, SAVI, MNDWI, NDBI and BSI to every image and write the seventeen-band result."""
    images = ImageSet(
        "images", IMAGE_KEY, METRE_GRID, BANDS + INDICES, folders=["obs_year"]
    )
    pixels_with_indices = with_indices(read_images(spark, data_dir))
    with Output.of_job(spark, output_dir, "indexed-images").replace() as release:
        return images.write(release, pixels_with_indices)


def valid_pixel_mask(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Flag pixels as valid for classification when all twelve bands are present and positive."""
    return with_validity(read_table(spark, data_dir, "image_pixels")).drop(*BANDS)


def pixel_coordinates(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute the centre of each distinct image cell in UTM, longitude/latitude and Web Mercator."""
    cells = read_table(spark, data_dir, "image_pixels").select("cx", "cy").distinct()
    utm_centres = cells.withColumns(
        dict(zip(("easting", "northing"), METRE_GRID.centre_point()))
    )
    lonlat_centres = with_projected(
        utm_centres, ("easting", "northing"), METRE_GRID.epsg, LONLAT, ("lon", "lat")
    )
    return with_projected(
        lonlat_centres, ("lon", "lat"), LONLAT, WEB_MERCATOR, ("web_x", "web_y")
    )


def band_percentiles(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute the exact 1st and 99th percentiles of every band of every image."""
    percentiles = image_quantiles(
        read_images(spark, data_dir), IMAGE_KEY, BANDS, CLAMP_PERCENTILES
    )
    return unpivot_bands(
        percentiles, IMAGE_KEY, n_values="{0}_n", p1="{0}_p1", p99="{0}_p99"
    )


def approx_band_percentiles(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate the clamp bounds and median per band and year across all images, in a single pass."""
    percentiles = approximate_quantiles(
        read_images(spark, data_dir),
        ["obs_year"],
        BANDS,
        CLAMP_PERCENTILES | {"p50": 0.5},
    )
    return unpivot_bands(
        percentiles,
        ["obs_year"],
        n_values="{0}_n",
        p1="{0}_p1",
        p50="{0}_p50",
        p99="{0}_p99",
    )


def percentile_clamp(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Remove outliers by clamping each band of each image to its own 1st and 99th percentiles."""
    return clamp_outliers(read_images(spark, data_dir), IMAGE_KEY, ["cx", "cy"])


def feature_scaling(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit each band's mean and standard deviation on the field samples, save them, and standardise all pixels."""
    scaler = Scaler.fit(
        filter_usable_samples(read_table(spark, data_dir, "field_samples")), BANDS
    )
    with Output.of_job(spark, output_dir, "scaling").replace() as release:
        release.write("scaling", scaler.to_table(spark))
    return scaler.apply(read_table(spark, data_dir, "image_pixels"))


def focal_texture(
    spark: SparkSession, data_dir: Inputs, *, band: str = NIR
) -> DataFrame:
    """Compute texture features: statistics of ``band`` (NIR by default) over each pixel's 3x3 neighbourhood."""
    return texture(read_table(spark, data_dir, "image_pixels"), IMAGE_KEY, band)


def edge_strength(
    spark: SparkSession, data_dir: Inputs, *, index: str = "ndvi"
) -> DataFrame:
    """Compute edge features: the Sobel gradient of ``index`` (NDVI by default) at every pixel."""
    index_values = read_table(spark, data_dir, "image_pixels").select(
        *IMAGE_PIXEL_KEY, spectral_index(index)
    )
    return sobel_gradient(index_values, IMAGE_KEY, index)


def index_change(
    spark: SparkSession, data_dir: Inputs, *, before: int = BEFORE, after: int = AFTER
) -> DataFrame:
    """Detect vegetation loss and gain by flagging pixels whose NDVI change is an outlier for their site."""
    ndvi = read_table(spark, data_dir, "image_pixels").select(
        *IMAGE_PIXEL_KEY, spectral_index("ndvi")
    )
    years = {str(before): before, str(after): after}
    ndvi_by_year = pivot_years(
        ndvi.filter("ndvi IS NOT NULL"), ["site_id", "cx", "cy"], ["ndvi"], years
    )
    changes = ndvi_by_year.selectExpr("*", f"ndvi_{after} - ndvi_{before} AS delta")
    return with_trend(changes, ["site_id"], ["cx", "cy"])


def nodata_fill(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fill cloud gaps from their edges inwards, write the images, and return one row per originally missing value."""
    images = ImageSet("images", IMAGE_KEY, METRE_GRID, BANDS, folders=["obs_year"])
    filled_pixels = fill_gaps(read_table(spark, data_dir, "image_pixels"), IMAGE_KEY)
    with Output.of_job(spark, output_dir, "filled-images").replace() as release:
        written_pixels = images.write(release, filled_pixels)
    gap_pixels = written_pixels.filter(count_where("{0} IS NULL OR {0}_round > 0") > 0)
    band_values = unpivot_bands(
        gap_pixels, IMAGE_PIXEL_KEY, filled_value="{0}", round_no="nullif({0}_round, 0)"
    )
    return band_values.filter("round_no IS NOT NULL OR filled_value IS NULL")


def image_block_export(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    block_size: int = 32,
    nodata: float = -9999.0,
    max_pixels: int = MAX_PIXELS,
) -> DataFrame:
    """Export the images as georeferenced rasters of packed blocks, with one header per image."""
    pixels = read_table(spark, data_dir, "image_pixels")
    headers = ImageSet("blocks", IMAGE_KEY, METRE_GRID, BANDS).checked_headers(
        pixels, max_pixels
    )
    blocks = pack_blocks(
        pixels, headers, IMAGE_KEY, METRE_GRID, BANDS, block_size, nodata
    )
    block_metadata = {"block_size": lit(block_size), "nodata": lit(float(nodata))}
    with Output.of_job(spark, output_dir, "image-blocks").replace() as release:
        release.write_all(blocks=blocks, headers=headers.withColumns(block_metadata))
    return release.read("blocks")
