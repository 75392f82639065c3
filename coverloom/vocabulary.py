"""Bands, land-cover classes and cell grids shared by all tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# The twelve Sentinel-2 surface reflectance bands, in file order.
BANDS = ("b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b9", "b11", "b12")
# Bands with a native resolution of 10 m. The others are 20 or 60 m.
FINE_BANDS = ("b2", "b3", "b4", "b8")
COARSE_BANDS = tuple(band for band in BANDS if band not in FINE_BANDS)
BLUE = "b2"
GREEN = "b3"
RED = "b4"
NIR = "b8"
SWIR = "b11"

# Scene pixels store reflectance multiplied by this scale factor.
REFLECTANCE_SCALE = 10_000

# The land-cover classes in alphabetical order. Each class is encoded as its index.
CLASSES = ("Barren", "Builtup", "Vegetation", "Water")
BARREN, BUILTUP, VEGETATION, WATER = range(len(CLASSES))

# Key columns for a prepared image and for one of its pixels.
IMAGE_KEY = ("site_id", "obs_year")
IMAGE_PIXEL_KEY = (*IMAGE_KEY, "cx", "cy")
# Key columns for a scene pixel, a yearly composite cell and a square grid tile.
OBSERVATION_KEY = ("scene_id", "gx", "gy")
YEARLY_CELL_KEY = ("obs_year", "gx", "gy")
TILE_KEY = ("tile_x", "tile_y")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, indexed east and north from the origin of a CRS.

    A cell is ``size / per`` CRS units wide. Storing the numerator and denominator separately keeps cell centres
    correctly rounded, which matters when a centre lies exactly on a polygon boundary.
    """

    epsg: int
    x: str
    y: str
    size: float
    per: float = 1

    @property
    def res(self) -> float:
        return self.size / self.per

    def border(self, index: Column) -> Column:
        """Return the coordinate of the west or south edge of the cell at ``index``."""
        return index * float(self.size) / self.per

    def centre(self, index: Column) -> Column:
        """Return the centre coordinate of the cell at ``index``."""
        return self.border(index + 0.5)

    def centre_point(self) -> tuple[Column, Column]:
        """Return the (x, y) centre coordinates of each row's cell."""
        return self.centre(col(self.x)), self.centre(col(self.y))

    def in_cells(self, coordinate: Column) -> Column:
        """Convert a coordinate from CRS units to cell units."""
        return coordinate * float(self.per) / self.size


DEGREE_GRID = Grid(epsg=4326, x="gx", y="gy", size=1, per=10_000)
METRE_GRID = Grid(epsg=32643, x="cx", y="cy", size=10)
CELLS_PER_HECTARE = 100
