"""Writing pixel tables as georeferenced images: tiled Parquet plus one header row per image."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from coverloom.errors import ImageTooLargeError, ResumeConflictError
from coverloom.functions.projection import LONLAT, METRES_PER_DEGREE, require_supported
from coverloom.runtime import checkpoint
from coverloom.sources.files import HadoopDirectory
from coverloom.sources.outputs import Output, Release
from coverloom.vocabulary import METRE_GRID, Grid

# Maximum size of an exported image, in pixels of its bounding box.
MAX_PIXELS = 10**13
# Images are stored in square tiles of 2**10 cells per side, so a large image is written by many tasks.
STORAGE_TILE_BITS = 10


@dataclass(frozen=True)
class ImageSet:
    """Storage layout for images identified by ``key``: pixels in ``table`` and headers in ``<table>_headers``.

    Rows are sorted by image and tile, so reading one image or window skips the other row groups. Output is
    partitioned only by the key columns in ``folders``, since a directory for each of millions of small images would
    overload the file system. Set ``regroup`` to repartition rows that are not spatially clustered; it costs a shuffle.
    """

    table: str
    key: Sequence[str]
    grid: Grid
    bands: Sequence[str]
    class_names: Sequence[str] = ()
    folders: Sequence[str] = ()
    regroup: bool = False

    def headers(self, pixels: DataFrame) -> DataFrame:
        """Return one row per image with its CRS, top left corner, cell size, extent in cells and band names."""
        grid = self.grid
        west, south = F.min(grid.x), F.min(grid.y)
        east, north = (F.max(axis).cast("long") + 1 for axis in (grid.x, grid.y))
        headers = pixels.groupBy(*self.key).agg(
            lit(grid.epsg).alias("epsg"),
            grid.border(west).alias("x0"),
            grid.border(north).alias("y0"),
            lit(grid.res).alias("res"),
            (east - west).alias("width"),
            (north - south).alias("height"),
            lit([band.upper() for band in self.bands]).alias("band_names"),
        )
        return (
            headers.withColumn("class_names", lit(list(self.class_names)))
            if self.class_names
            else headers
        )

    def checked_headers(self, pixels: DataFrame, max_pixels: int) -> DataFrame:
        """Return the headers, raising ``ImageTooLargeError`` if any image exceeds ``max_pixels``."""
        headers = checkpoint(self.headers(pixels))
        oversized = headers.filter(
            col("width").cast("double") * col("height") > max_pixels
        )
        for image in oversized.select(*self.key, "width", "height").take(1):
            raise ImageTooLargeError(
                f"Image {image.asDict()} has more than {max_pixels} pixels"
            )
        return headers

    def _write_pixels(self, release: Release, pixels: DataFrame) -> None:
        tile_key = [
            *self.key,
            *[
                shiftright(axis, STORAGE_TILE_BITS)
                for axis in (self.grid.y, self.grid.x)
            ],
        ]
        clustered = pixels.repartition(*tile_key) if self.regroup else pixels
        release.write(
            self.table,
            clustered.sortWithinPartitions(*self.folders, *tile_key),
            partition_by=self.folders,
        )

    def write(
        self, release: Release, pixels: DataFrame, max_pixels: int | None = None
    ) -> DataFrame:
        """Write the images and read them back. ``max_pixels``, if set, is enforced before anything is written."""
        headers = (
            None if max_pixels is None else self.checked_headers(pixels, max_pixels)
        )
        self._write_pixels(release, pixels)
        written = release.read(self.table)
        release.write(
            f"{self.table}_headers",
            self.headers(written) if headers is None else headers,
        )
        return written


def metre_grid(epsg: int, metres: float) -> Grid:
    """Return a grid with a cell size of ``metres`` in any supported CRS, measured at the equator for lon/lat."""
    require_supported(epsg)
    return replace(
        METRE_GRID,
        epsg=epsg,
        size=metres,
        per=METRES_PER_DEGREE if epsg == LONLAT else 1,
    )


@dataclass(frozen=True)
class PendingYear:
    """The keys of one year's ``images`` that run ``run_no`` still has to write."""

    run_no: int
    year: int
    images: DataFrame


class ResumableExport:
    """An export that is published year by year, so a restart skips completed images.

    ``planned`` holds the keys of all images to write, and ``made_with`` the parameters that determine their content.
    Images and their rows in the ``finished`` table are published in the same release, which keeps them consistent.
    """

    def __init__(
        self, output: Output, images: ImageSet, planned: DataFrame, made_with: dict
    ):
        self.output = output
        self.images = images
        self._planned = planned
        self._made_with = json.loads(json.dumps(made_with))
        previous_params = output.notes().get("made_with", self._made_with)
        if previous_params != self._made_with:
            raise ResumeConflictError(
                f"{output.path} was started with {previous_params}, not with {self._made_with}"
            )

    def pending(self) -> list[PendingYear]:
        """Register a new run and return the unfinished images by year. If there are none, nothing is written."""
        remaining = self._planned
        if self.output.has("finished"):
            remaining = remaining.join(
                self.output.read("finished"), list(self.images.key), "anti"
            )
        remaining = checkpoint(remaining)
        years = sorted(
            row.obs_year for row in remaining.select("obs_year").distinct().collect()
        )
        if not years:
            return []
        runs_dir = HadoopDirectory(self.output.spark, f"{self.output.path}/_runs")
        run_no = len(runs_dir.names()) + 1
        runs_dir.create(str(run_no))
        return [
            PendingYear(run_no, year, remaining.filter(col("obs_year") == year))
            for year in years
        ]

    def stage(
        self, pending: PendingYear, pixels: DataFrame, max_pixels: int | None = None
    ) -> Release:
        """Write one year's images. They are not visible to readers until the returned release is published."""
        release = self.output.append(made_with=self._made_with)
        self.images.write(release, pixels, max_pixels)
        run_metadata = {
            "run_no": lit(pending.run_no),
            "made_with": lit(json.dumps(self._made_with)),
        }
        release.write("finished", pending.images.withColumns(run_metadata))
        return release

    def summarise(self, *aggregates: str) -> DataFrame:
        """Return the run number and the SQL band ``aggregates`` for each finished image that has pixels."""
        key = list(self.images.key)
        if self.output.has("finished"):
            finished = self.output.read("finished")
            pixels = self.output.read(self.images.table)
        else:
            band_exprs = [f"0D AS {band}" for band in self.images.bands]
            finished = pixels = self._planned.filter("false").selectExpr(
                *key, "0 AS run_no", *band_exprs
            )
        return finished.select(*key, "run_no").join(
            pixels.groupBy(*key).agg(*map(expr, aggregates)), key
        )
