"""Mosaic a layer's overlapping files into a single raster, keeping the first valid value per cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from coverloom.operators.blocks import (
    BLOCK_HEIGHT,
    BLOCK_WIDTH,
    explode_block_rows,
    block_statistics,
    get_distinct_valid_blocks,
    get_valid_blocks,
    unpack,
)
from coverloom.operators.joins import KeyFilter, LookupTable
from coverloom.operators.ranking import with_running_totals
from coverloom.runtime import checkpoint, repartition_fixed
from coverloom.sources.outputs import Output
from coverloom.vocabulary import BANDS

MERGE_ORDER = ("piece_no", "raster_id")
MOSAIC_CELL = ("layer_id", "band", "px_row", "px_col")
# Metadata columns that a mosaic inherits from its first file.
INHERITED = ("kind", "obs_year", "epsg", "res", "block_size", "nodata", "band_names")

MOSAIC_TILE = 256
# Skew threshold: layers with at most this many files in every tile are merged by tile, in one task per tile.
MAX_FILES_PER_TILE = 32


def first_file(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from a layer's first file, as a struct named ``first``."""
    return min_by(struct(*columns), struct(*MERGE_ORDER)).alias("first")


def compute_file_placements(rasters: DataFrame) -> DataFrame:
    """Add the layer's ``status`` and ``n_files`` to each file.

    Files with status 'ok' also get the mosaic origin and their offsets from it, in cells.
    """
    status = """CASE WHEN min(epsg) != max(epsg) THEN 'mixed_crs'
                     WHEN min(res) != max(res) THEN 'mixed_res'
                     WHEN min(size(band_names)) != max(size(band_names)) THEN 'mixed_bands' ELSE 'ok' END"""
    layers = rasters.groupBy("layer_id").agg(
        expr(f"{status} AS status"),
        count("*").alias("n_files"),
        expr(f"if({status} = 'ok', min(x0), NULL) AS mosaic_x0"),
        expr(f"if({status} = 'ok', max(y0), NULL) AS mosaic_y0"),
    )
    return _with_offsets(
        LookupTable.of(layers).join(rasters, ["layer_id"], spread_by=["raster_id"]),
        "mosaic",
    )


def _with_offsets(files: DataFrame, corner: str) -> DataFrame:
    return files.selectExpr(
        "*",
        f"bigint(round((x0 - {corner}_x0) / res)) AS col_offset",
        f"bigint(round(({corner}_y0 - y0) / res)) AS row_offset",
    )


def get_rejected_layers(placements: DataFrame) -> DataFrame:
    return (
        placements.filter("status != 'ok'")
        .selectExpr("layer_id", "status AS reason")
        .distinct()
    )


def build_mosaic_headers(placements: DataFrame) -> DataFrame:
    """Return the mosaic origin, size and first-file metadata for each layer whose files are compatible."""
    return (
        placements.filter("status = 'ok'")
        .groupBy("layer_id", col("mosaic_x0").alias("x0"), col("mosaic_y0").alias("y0"))
        .agg(
            expr("max(col_offset + width) AS width"),
            expr("max(row_offset + height) AS height"),
            first_file(*INHERITED),
        )
        .selectExpr("* EXCEPT (first)", "first.*")
    )


def _unpack_valid_cells(blocks: DataFrame) -> DataFrame:
    mosaic_coords = {
        f"px_{axis}": expr(f"int(px_{axis} + {axis}_offset)") for axis in ("row", "col")
    }
    return unpack(blocks).filter("cell_value IS NOT NULL").withColumns(mosaic_coords)


def _select_first_values(cells: DataFrame, *within: str) -> DataFrame:
    first_agg = F.min(struct(*MERGE_ORDER, "cell_value")).alias("first")
    first_values = cells.groupBy("layer_id", *within, *MOSAIC_CELL[1:]).agg(first_agg)
    return first_values.selectExpr(
        *MOSAIC_CELL, "first.cell_value", "first.raster_id AS source_raster_id"
    )


def _merge_by_tile(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Shuffle packed blocks to the mosaic tiles they overlap, then merge each tile within its partition."""
    tiled_blocks = get_distinct_valid_blocks(blocks, files)
    for axis, length in (("row", BLOCK_HEIGHT), ("col", BLOCK_WIDTH)):
        start = f"{axis}_offset + block_{axis} * block_size"
        tiles = f"sequence(floor(({start}) / {MOSAIC_TILE}), floor(({start} + {length} - 1) / {MOSAIC_TILE}))"
        tiled_blocks = tiled_blocks.selectExpr("*", f"explode({tiles}) AS tile_{axis}")
    cells = _unpack_valid_cells(
        repartition_fixed(tiled_blocks, "layer_id", "tile_row", "tile_col")
    )
    in_tile = f"floor(px_row / {MOSAIC_TILE}) = tile_row AND floor(px_col / {MOSAIC_TILE}) = tile_col"
    return _select_first_values(cells.filter(in_tile), "tile_row", "tile_col")


def _merge_by_cell(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Merge cells with map-side aggregation before the shuffle. Supports any number of overlapping files."""
    return _select_first_values(_unpack_valid_cells(get_valid_blocks(blocks, files)))


def _split_by_tile_skew(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split files into those of unskewed and skewed layers. The second result is None if no layer is skewed."""
    candidates = files.filter(col("n_files") > MAX_FILES_PER_TILE)
    if candidates.isEmpty():
        return files, None
    for axis, length in (("row", "height"), ("col", "width")):
        tiles = f"sequence(floor({axis}_offset / {MOSAIC_TILE}), floor(({axis}_offset + {length} - 1) / {MOSAIC_TILE}))"
        candidates = candidates.selectExpr("*", f"explode({tiles}) AS tile_{axis}")
    tiles = candidates.groupBy("layer_id", "tile_row", "tile_col").count()
    skewed_layers = LookupTable.counted(
        tiles.filter(col("count") > MAX_FILES_PER_TILE).select("layer_id").distinct()
    )
    if skewed_layers.table.isEmpty():
        return files, None
    unskewed, skewed = (
        skewed_layers.join(files, ["layer_id"], how, spread_by=["raster_id"])
        for how in ("anti", "semi")
    )
    return checkpoint(unskewed), checkpoint(skewed)


def merge_first_valid_cells(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return the first valid ``cell_value`` and its ``source_raster_id`` per layer, band and mosaic cell.

    ``files`` holds headers with ``row_offset``, ``col_offset`` and their layer's ``n_files``.
    The result is clustered by layer and tile.
    """
    unskewed, skewed = _split_by_tile_skew(files)
    merged = _merge_by_tile(blocks, unskewed)
    if skewed is None:
        return merged
    tile_key = [floor(col(axis) / MOSAIC_TILE) for axis in ("px_row", "px_col")]
    return merged.unionByName(
        _merge_by_cell(blocks, skewed).repartition("layer_id", *tile_key)
    )


def build_mosaic_runs(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return unmerged cell runs in mosaic coordinates, with each file's merge order in ``turn``.

    This needs no shuffle, except that skewed layers are pre-merged to limit the number of overlapping runs.
    """
    unskewed, skewed = _split_by_tile_skew(files)
    mosaic_coords = "px_row + row_offset AS px_row", "px_col + col_offset AS px_col"
    runs = explode_block_rows(get_valid_blocks(blocks, unskewed)).withColumn(
        "turn", struct(*MERGE_ORDER)
    )
    runs = runs.selectExpr("layer_id", "band", *mosaic_coords, "run", "turn")
    if skewed is None:
        return runs
    return runs.union(
        _merge_by_cell(blocks, skewed).selectExpr(
            *MOSAIC_CELL, "array(cell_value)", "struct(0, 0L)"
        )
    )


def merge_first_valid_bands(
    candidates: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    """Select the first valid value of each band per ``cell_key``. ``n_sources`` counts the contributing files."""
    band_aggs = [
        F.min(when(isnotnull(band), struct(*MERGE_ORDER, band))).alias(band)
        for band in BANDS
    ]
    source_ids = array_distinct(
        array_compact(array(*[f"{band}.raster_id" for band in BANDS]))
    )
    merged = candidates.groupBy(*cell_key).agg(*band_aggs)
    return merged.select(
        *cell_key,
        size(source_ids).alias("n_sources"),
        *[f"{band}.{band}" for band in BANDS],
    )


class IncrementalMosaics:
    """Append-only mosaics in which new files fill gaps without overwriting existing values.

    Cell coordinates are relative to the *anchor*, the origin of the layer's first file, and may be negative.
    Extending the mosaic north or west therefore only updates the header; stored cells are never rewritten.
    """

    def __init__(self, output: Output):
        self.output = output

    def headers(self) -> DataFrame:
        return self.output.read_latest("headers", ["layer_id"])

    def cells(self) -> DataFrame:
        return self.output.read("cells")

    def report(self) -> DataFrame:
        """Return each file's merge order, the number of cells it added and its mosaic's cumulative valid cell count."""
        pieces = with_running_totals(
            self.output.history("pieces"),
            ["layer_id"],
            ["release", *MERGE_ORDER],
            merge_no=lit(1),
            n_mosaic=col("n_added"),
        )
        return pieces.selectExpr(
            "raster_id",
            "layer_id",
            "int(merge_no)",
            "accepted",
            "n_valid",
            "n_added",
            "n_mosaic",
        )

    def merge(self, blocks: DataFrame, rasters: DataFrame) -> None:
        """Merge the files that have not been merged yet, in order of ``piece_no`` and ``raster_id``."""
        has_state = self.output.has("pieces")
        if has_state:
            rasters = rasters.join(self.output.read("pieces"), "raster_id", "anti")
        files = checkpoint(self._placed(rasters, self.headers() if has_state else None))
        if has_state and files.isEmpty():
            return

        new_cells = merge_first_valid_cells(blocks, files.filter("accepted"))
        if has_state:
            existing_cells = KeyFilter.of(files, "layer_id").apply(self.cells())
            new_cells = new_cells.join(
                existing_cells.hint("merge"), list(MOSAIC_CELL), "anti"
            )
        with self.output.append() as release:
            release.write_all(cells=new_cells, headers=self._grown_headers(files))
            release.write(
                "pieces", self._ledger(blocks, rasters, files, release.read("cells"))
            )

    @staticmethod
    def _placed(rasters: DataFrame, headers: DataFrame | None) -> DataFrame:
        """Add the layer's stored or new header (``mosaic``), anchor offsets and an ``accepted`` flag to each file."""
        fields = [*INHERITED, "x0", "y0", "width", "height", "anchor_x0", "anchor_y0"]
        candidates = rasters.selectExpr("*", "x0 AS anchor_x0", "y0 AS anchor_y0")
        if headers is not None:
            # A stored header takes precedence because its null piece_no sorts first.
            candidates = candidates.unionByName(headers, allowMissingColumns=True)
        layers = candidates.groupBy("layer_id").agg(
            first_file(*fields), count("raster_id").alias("n_files")
        )
        is_compatible = "epsg = first.epsg AND res = first.res AND size(band_names) = size(first.band_names)"
        files = LookupTable.of(layers).join(
            rasters, ["layer_id"], spread_by=["raster_id"]
        )
        anchored = files.selectExpr(
            "* EXCEPT (first)",
            "first AS mosaic",
            f"{is_compatible} AS accepted",
            f"if({is_compatible}, first.anchor_x0, NULL) AS anchor_x0",
            f"if({is_compatible}, first.anchor_y0, NULL) AS anchor_y0",
        )
        return _with_offsets(anchored, "anchor")

    @staticmethod
    def _grown_headers(files: DataFrame) -> DataFrame:
        old_west = "bigint(round((mosaic.x0 - anchor_x0) / res))"
        old_top = "bigint(round((anchor_y0 - mosaic.y0) / res))"
        extents = (
            files.filter("accepted")
            .groupBy("layer_id", "mosaic", "anchor_x0", "anchor_y0")
            .agg(
                expr(f"min(least(col_offset, {old_west})) AS west"),
                expr(f"min(least(row_offset, {old_top})) AS top"),
                expr(
                    f"max(greatest(col_offset + width, {old_west} + mosaic.width)) AS east"
                ),
                expr(
                    f"max(greatest(row_offset + height, {old_top} + mosaic.height)) AS bottom"
                ),
            )
        )
        return extents.selectExpr(
            "layer_id",
            "anchor_x0 + west * mosaic.res AS x0",
            "anchor_y0 - top * mosaic.res AS y0",
            "east - west AS width",
            "bottom - top AS height",
            "anchor_x0",
            "anchor_y0",
            *[f"mosaic.{name}" for name in INHERITED],
        )

    @staticmethod
    def _ledger(
        blocks: DataFrame, rasters: DataFrame, files: DataFrame, new_cells: DataFrame
    ) -> DataFrame:
        valid_counts = (
            block_statistics(blocks, rasters)
            .groupBy("raster_id")
            .agg(F.sum("n_valid").alias("n_valid"))
        )
        added_counts = new_cells.groupBy(
            col("source_raster_id").alias("raster_id")
        ).agg(count("*").alias("n_added"))
        pieces = files.select("raster_id", "layer_id", "piece_no", "accepted")
        file_stats = pieces.join(valid_counts, "raster_id", "left").join(
            added_counts, "raster_id", "left"
        )
        return file_stats.fillna(0, ["n_valid", "n_added"])
