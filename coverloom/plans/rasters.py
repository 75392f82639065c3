"""Jobs that convert downloaded, block-packed raster files into analysis-ready images."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, lit, size, when

from coverloom.functions.projection import LONLAT, SUPPORTED_CODES, require_supported
from coverloom.operators.alignment import align_layers, aligned_headers
from coverloom.operators.bands import band_pivot_columns, band_number
from coverloom.operators.blocks import (
    BLOCK_KEY,
    block_statistics,
    get_distinct_valid_blocks,
    explode_all_cells,
    unpack,
    get_invalid_blocks,
)
from coverloom.operators.joins import LookupTable
from coverloom.operators.mosaic import (
    IncrementalMosaics,
    first_file,
    merge_first_valid_bands,
    merge_first_valid_cells,
    build_mosaic_headers,
    build_mosaic_runs,
    compute_file_placements,
    get_rejected_layers,
)
from coverloom.operators.resample import (
    build_block_windows,
    group_by_target_cell,
    build_mosaic_windows,
    reproject,
    reproject_named_bands,
    num_partitions_for_reprojection,
    resample_files,
    build_resampled_headers,
    num_partitions_for_cells,
)
from coverloom.runtime import repartition_fixed, union_all, materialize_table
from coverloom.sources.images import ImageSet, metre_grid
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import BANDS, METRE_GRID, Grid

__all__ = [
    "raster_ingest",
    "raster_trim_bands",
    "raster_metadata",
    "bands_to_wide",
    "mosaic_grid",
    "raster_mosaic",
    "mosaic_append_pieces",
    "raster_reproject_utm",
    "raster_resample_bilinear",
    "resample_nearest",
    "resample_bicubic",
    "raster_align_bands",
    "raster_prepare",
    "mixed_rasters_to_images",
]

RASTER_TABLES = ("raster_blocks", "rasters")


def raster_ingest(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Unpack raster files into a georeferenced pixel table, masking nodata and quarantining invalid blocks.

    The output has a row for every cell of every file, even if blocks are missing.
    """
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    pixels = explode_all_cells(blocks, rasters).selectExpr(
        "raster_id",
        "band",
        "px_row",
        "px_col",
        "x0 + (px_col + 0.5D) * res AS x",
        "y0 - (px_row + 0.5D) * res AS y",
        "cell_value",
    )
    with Output.of_job(spark, output_dir, "raster-pixels").replace() as release:
        release.write_all(
            pixels=pixels,
            headers=rasters,
            quarantine=get_invalid_blocks(blocks, rasters),
        )
    return release.read("pixels")


def _select_first_bands(rasters: DataFrame, n_bands: int) -> DataFrame:
    """Return the headers of files with at least ``n_bands`` bands, truncated to the first ``n_bands``."""
    eligible_rasters = rasters.filter(size("band_names") >= n_bands)
    return eligible_rasters.withColumn("band_names", F.slice("band_names", 1, n_bands))


def raster_trim_bands(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_bands: int = len(BANDS),
) -> DataFrame:
    """Copy each file's first ``n_bands`` bands (12 by default), reject files with fewer, and summarize the output."""
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    headers = _select_first_bands(rasters, n_bands)
    trimmed_blocks = get_distinct_valid_blocks(
        blocks.filter(col("band") <= n_bands), headers
    ).select(*BLOCK_KEY, "cells")
    with Output.of_job(spark, output_dir, "trimmed-rasters").replace() as release:
        release.write_all(rasters=headers, raster_blocks=trimmed_blocks)

    raster_stats = (
        block_statistics(release.read("raster_blocks"), release.read("rasters"))
        .groupBy("raster_id")
        .agg(
            count("*").alias("n_blocks"),
            F.sum("n_valid").alias("n_valid"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
    band_names = release.read("rasters").selectExpr(
        "raster_id", "array_join(band_names, ',') AS kept_names"
    )
    status = f"""CASE WHEN size(band_names) > {n_bands} THEN 'trimmed'
                      WHEN size(band_names) = {n_bands} THEN 'unchanged' ELSE 'too_few_bands' END AS status"""
    files = rasters.selectExpr("raster_id", status, "size(band_names) AS bands_in")
    return files.join(
        band_names.join(raster_stats, "raster_id", "left").fillna(0),
        "raster_id",
        "left",
    )


def raster_metadata(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Catalogue every band of every file with its CRS, resolution, extent, coverage and value range."""
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    band_stats = (
        block_statistics(blocks, rasters)
        .groupBy("raster_id", "band")
        .agg(
            F.sum("n_valid").alias("n_valid"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
    bands = rasters.selectExpr("*", "explode(sequence(1, size(band_names))) AS band")
    return bands.join(band_stats, ["raster_id", "band"], "left").selectExpr(
        "raster_id",
        "band",
        "band_names[band - 1] AS band_name",
        "epsg",
        "res",
        "width",
        "height",
        "x0 AS min_x",
        "y0 - height * res AS min_y",
        "x0 + width * res AS max_x",
        "y0 AS max_y",
        "coalesce(n_valid, 0) AS n_valid",
        "coalesce(n_valid, 0) / (bigint(width) * height) AS valid_share",
        "min_value",
        "max_value",
        "try_divide(value_sum, n_valid) AS mean_value",
    )


def bands_to_wide(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Pivot each file's bands, selected by name, into one row per pixel.

    A block's bands are co-located before unpacking, so individual cells are never shuffled.
    """
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    band_blocks = get_distinct_valid_blocks(blocks, rasters).withColumn(
        "band", band_number("get(band_names, band - 1)")
    )
    partition_key = ["raster_id", "block_row", "block_col"]
    cells = unpack(
        repartition_fixed(band_blocks.filter("band > 0"), *partition_key)
    ).filter("cell_value IS NOT NULL")
    return (
        cells.groupBy(*partition_key, "px_row", "px_col")
        .agg(*band_pivot_columns())
        .drop("block_row", "block_col")
    )


def mosaic_grid(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Plan mosaics from headers only: check that each layer's files are compatible and compute their offsets."""
    placements = compute_file_placements(read_table(spark, data_dir, "rasters"))
    mosaic_sizes = build_mosaic_headers(placements).selectExpr(
        "layer_id", "width AS mosaic_width", "height AS mosaic_height"
    )
    with_sizes = LookupTable.of(mosaic_sizes).join(
        placements, ["layer_id"], "left", spread_by=["raster_id"]
    )
    mosaic_cols = [f"mosaic_{name}" for name in ("x0", "y0", "width", "height")]
    return with_sizes.select(
        "raster_id", "layer_id", "status", *mosaic_cols, "col_offset", "row_offset"
    )


def raster_mosaic(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge each layer's overlapping files into one raster, keeping the first valid value for each cell.

    Layers whose files differ in CRS, resolution or band count are listed in the ``refused`` table.
    """
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    placements = compute_file_placements(rasters)
    cells = merge_first_valid_cells(blocks, placements.filter("status = 'ok'"))
    with Output.of_job(spark, output_dir, "mosaics").replace() as release:
        release.write_all(
            cells=cells,
            headers=build_mosaic_headers(placements),
            refused=get_rejected_layers(placements),
        )
    return release.read("cells")


def mosaic_append_pieces(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Initialize each layer's stored mosaic from its first file, merge in the rest, and report what each file added."""
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    mosaics = IncrementalMosaics(Output.of_job(spark, output_dir, "stored-mosaics"))
    initial_files = (
        rasters.groupBy("layer_id").agg(first_file(*rasters.columns)).select("first.*")
    )
    mosaics.merge(blocks, initial_files)
    mosaics.merge(blocks, rasters)
    return mosaics.report()


def _target_grid(epsg: int, res: float) -> Grid:
    require_supported(epsg)
    return replace(METRE_GRID, epsg=epsg, size=res)


def write_reprojected(
    blocks: DataFrame,
    rasters: DataFrame,
    source_epsg: int,
    grid: Grid,
    output: Output,
    method: str = "bilinear",
) -> DataFrame:
    """Reproject the files in ``source_epsg`` to ``grid``, write them in tiles with new headers, and read them back."""
    files = rasters.filter(col("epsg") == source_epsg)
    windows = build_block_windows(blocks, files, ["raster_id", "x0", "y0", "res"])
    cells = reproject(windows, source_epsg, grid, method).select(
        "raster_id", "band", grid.x, grid.y, "cell_value"
    )
    with output.replace() as release:
        # Cells are already clustered by window, so the output files are tiled without another shuffle.
        release.write("cells", cells)
        grid_headers = (
            ImageSet("cells", ["raster_id"], grid, BANDS)
            .headers(release.read("cells"))
            .drop("band_names")
        )
        release.write(
            "refused",
            rasters.filter(f"epsg != {source_epsg}").selectExpr(
                "raster_id", "'other_crs' reason"
            ),
        )
        release.write(
            "headers",
            grid_headers.join(
                files.select("raster_id", "file_name", "band_names"), "raster_id"
            ),
        )
    return release.read("cells")


def raster_reproject_utm(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    source_epsg: int = LONLAT,
    target_epsg: int = METRE_GRID.epsg,
    target_res: float = METRE_GRID.res,
) -> DataFrame:
    """Reproject files with bilinear interpolation, by default from longitude/latitude to 10 m cells in UTM zone 43N.

    Files in any other CRS are listed in the ``refused`` table; use ``mixed_rasters_to_images`` for mixed-CRS input.
    """
    grid = _target_grid(target_epsg, target_res)
    output = Output.of_job(spark, output_dir, "reprojected")
    return write_reprojected(
        *read_tables(spark, data_dir, *RASTER_TABLES), source_epsg, grid, output
    )


def _write_cells_and_headers(
    cells: DataFrame, headers: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write the ``cells`` and ``headers`` tables if ``output_dir`` is set, and return the cells."""
    if output_dir is None:
        return cells
    with Output(cells.sparkSession, output_dir).replace() as release:
        release.write_all(cells=cells, headers=headers)
    return release.read("cells")


def _resampled(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None,
    which: str,
    res: float | tuple,
    method: str,
) -> DataFrame:
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    files = rasters.filter(which)
    return _write_cells_and_headers(
        resample_files(blocks, files, res, method),
        build_resampled_headers(files, res),
        output_dir,
    )


def raster_resample_bilinear(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    epsg: int = METRE_GRID.epsg,
    target_res: float | tuple[float, float] = 15,
) -> DataFrame:
    """Resample all files in the given CRS to a common resolution with bilinear interpolation."""
    return _resampled(
        spark, data_dir, output_dir, f"epsg = {epsg}", target_res, "bilinear"
    )


def resample_nearest(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    epsg: int = METRE_GRID.epsg,
    target_res: float = METRE_GRID.res,
) -> DataFrame:
    """Upsample coarse files (to 10 m by default) with nearest neighbour, which introduces no new values."""
    return _resampled(
        spark,
        data_dir,
        output_dir,
        f"epsg = {epsg} AND res > {target_res}D",
        target_res,
        "nearest",
    )


def resample_bicubic(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    epsg: int = METRE_GRID.epsg,
    target_res: float = METRE_GRID.res,
) -> DataFrame:
    """Upsample coarse files (to 10 m by default) with cubic convolution, using bilinear near gaps and edges."""
    return _resampled(
        spark,
        data_dir,
        output_dir,
        f"epsg = {epsg} AND res > {target_res}D",
        target_res,
        "bicubic",
    )


def raster_align_bands(
    spark: SparkSession, data_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Stack each product's 10, 20 and 60 m files into one twelve-band raster on the grid of its red band."""
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    files = rasters.filter("kind = 'native'")
    return _write_cells_and_headers(
        align_layers(blocks, files), aligned_headers(files), output_dir
    )


def prepared_images(
    blocks: DataFrame, placements: DataFrame, source_epsg: int, grid: Grid
) -> DataFrame:
    """Mosaic and reproject the layers with compatible files. Files are merged within each reprojection window."""
    files = placements.filter("status = 'ok'")
    runs = build_mosaic_runs(blocks.filter(col("band") <= len(BANDS)), files)
    origins = LookupTable.counted(
        build_mosaic_headers(placements).select(
            "layer_id", "obs_year", "x0", "y0", "res"
        )
    )
    georeferenced = origins.join(runs, ["layer_id"], spread_by=["px_row"])
    windows = build_mosaic_windows(
        georeferenced,
        origins.table.columns,
        len(BANDS),
        num_partitions_for_reprojection(files, source_epsg, grid),
    )
    grouped_samples = group_by_target_cell(
        reproject(windows, source_epsg, grid), windows, ["cx", "cy"]
    )
    return grouped_samples.agg(*band_pivot_columns()).select(
        "layer_id", "obs_year", "cx", "cy", *BANDS
    )


def raster_prepare(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    source_epsg: int = LONLAT,
    target_epsg: int = METRE_GRID.epsg,
    target_res: float = METRE_GRID.res,
) -> DataFrame:
    """Build one analysis-ready image per layer: keep twelve bands, mosaic the files and reproject to UTM.

    Rejected files and layers are listed with a reason in the ``refused`` table. Each stored image also includes
    the year of its first file, so that downstream jobs can use it as input.
    """
    images = ImageSet(
        "images", ["layer_id"], _target_grid(target_epsg, target_res), BANDS
    )
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    placements = compute_file_placements(
        _select_first_bands(rasters.filter(col("epsg") == source_epsg), len(BANDS))
    )
    prepared = prepared_images(blocks, placements, source_epsg, images.grid)

    reason = f"""CASE WHEN epsg != {source_epsg} THEN 'other_crs'
                      WHEN size(band_names) < {len(BANDS)} THEN 'too_few_bands' END AS reason"""
    rejected_files = rasters.selectExpr("layer_id", "raster_id", reason).filter(
        "reason IS NOT NULL"
    )
    with Output.of_job(spark, output_dir, "prepared-images").replace() as release:
        release.write(
            "refused",
            rejected_files.unionByName(
                get_rejected_layers(placements), allowMissingColumns=True
            ),
        )
        return images.write(release, prepared).drop("obs_year")


def mixed_rasters_to_images(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    target_epsg: int = METRE_GRID.epsg,
    metres: float = METRE_GRID.res,
) -> DataFrame:
    """Merge files with mixed CRSs, resolutions and bands into one twelve-band image per layer (10 m by default).

    Each file is reprojected from its own CRS with bilinear interpolation, then the first valid value in piece order is
    kept for each cell and band. Files that yield no valid values are listed with a reason in the ``refused`` table.
    """
    images = ImageSet(
        "images", ["layer_id"], metre_grid(target_epsg, metres), BANDS, regroup=True
    )
    blocks, rasters = read_tables(spark, data_dir, *RASTER_TABLES)
    is_supported = col("epsg").isin(*SUPPORTED_CODES)
    epsg_codes = sorted(
        row.epsg
        for row in rasters.filter(is_supported).select("epsg").distinct().collect()
    ) or [target_epsg]
    by_crs = (
        reproject_named_bands(
            blocks, rasters, code, images.grid, ["layer_id", "piece_no"]
        )
        for code in epsg_codes
    )
    candidates = materialize_table(union_all(by_crs), "offers")
    year_lookup = LookupTable.of(
        rasters.groupBy("layer_id")
        .agg(first_file("obs_year"))
        .select("layer_id", "first.obs_year")
    )
    cell_key = ["layer_id", "cx", "cy"]
    by_cell = candidates.repartition(
        num_partitions_for_cells(spark, candidates.count()), *cell_key
    )
    merged = year_lookup.join(
        merge_first_valid_bands(by_cell, cell_key), ["layer_id"], spread_by=["cx", "cy"]
    )

    has_known_band = arrays_overlap("band_names", lit([band.upper() for band in BANDS]))
    reason = (
        when(~is_supported, "unsupported_crs")
        .when(~has_known_band, "no_known_band")
        .otherwise("no_valid_cell")
    )
    rejected_files = rasters.join(
        candidates.select("raster_id").distinct(), "raster_id", "anti"
    )
    with Output.of_job(spark, output_dir, "merged-images").replace() as release:
        release.write(
            "refused",
            rejected_files.select(
                "layer_id", "raster_id", "file_name", reason.alias("reason")
            ),
        )
        return images.write(
            release,
            merged.select("layer_id", "obs_year", "cx", "cy", "n_sources", *BANDS),
        )
