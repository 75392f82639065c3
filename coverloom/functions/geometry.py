"""Column expressions for planar geometry.

A ring is an ``array<struct<x, y>>``. It is implicitly closed, so repeating the first point is optional.
An edge is a ``struct<x1, y1, x2, y2>``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    concat,
    exists,
    greatest,
    least,
    lit,
    sign,
    size,
    struct,
    when,
    zip_with,
)


class BoundingBox(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    west: Column
    south: Column
    east: Column
    north: Column

    @classmethod
    def around_edge(cls, edge: Column) -> BoundingBox:
        xs, ys = (edge.x1, edge.x2), (edge.y1, edge.y2)
        return cls(least(*xs), least(*ys), greatest(*xs), greatest(*ys))

    @classmethod
    def around_points(cls, points: Column) -> BoundingBox:
        return cls(
            array_min(points.x),
            array_min(points.y),
            array_max(points.x),
            array_max(points.y),
        )

    def overlaps(self, other: BoundingBox) -> Column:
        overlaps_y = (self.south <= other.north) & (self.north >= other.south)
        return overlaps_y & (self.west <= other.east) & (self.east >= other.west)


def make_point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def make_edge(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def lonlat_ring(col_name: str) -> Column:
    """Cast an ``array<struct<lon, lat>>`` column to a ring."""
    return col(col_name).cast("array<struct<x: double, y: double>>")


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring, including the closing edge."""
    next_points = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return zip_with(
        ring, next_points, lambda start, end: make_edge(start.x, start.y, end.x, end.y)
    )


def pointing_north(edge: Column) -> Column:
    """Orient an edge so that ``y1 <= y2``, swapping its endpoints if needed."""
    return when(edge.y1 <= edge.y2, edge).otherwise(
        make_edge(edge.x2, edge.y2, edge.x1, edge.y1)
    )


def _cross_product(edge: Column, x: Column, y: Column) -> Column:
    x1, y1 = edge.x1, edge.y1
    return (edge.x2 - x1) * (y - y1) - (edge.y2 - y1) * (x - x1)


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if the point is left of the directed edge, -1 if right of it, and 0 if collinear."""
    return sign(_cross_product(edge, x, y))


def line_intersects_square(edge: Column, x: Column, y: Column, side: float) -> Column:
    """Check whether the infinite line through an edge intersects an axis-aligned square centred at (x, y)."""
    max_cross_product = (F.abs(edge.x2 - edge.x1) + F.abs(edge.y2 - edge.y1)) * (
        side / 2
    )
    return F.abs(_cross_product(edge, x, y)) <= max_cross_product


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon (even-odd rule) or on its boundary.

    ``edges`` may omit any edge that cannot intersect a ray cast east from the point.
    """

    def crosses_ray(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            _orientation(edge, x, y) == sign(edge.y2 - edge.y1)
        )

    def covers_point(edge: Column) -> Column:
        return BoundingBox.around_edge(edge).overlaps(BoundingBox(x, y, x, y)) & (
            _orientation(edge, x, y) == 0
        )

    is_inside = aggregate(
        edges, lit(False), lambda is_odd, edge: is_odd != crosses_ray(edge)
    )
    return is_inside | exists(edges, covers_point)


def edges_intersect(edge_a: Column, edge_b: Column) -> Column:
    """Check whether two edges share at least one point."""

    def straddles(edge: Column, line: Column) -> Column:
        return (
            _orientation(line, edge.x1, edge.y1) * _orientation(line, edge.x2, edge.y2)
            <= 0
        )

    return (
        BoundingBox.around_edge(edge_a).overlaps(BoundingBox.around_edge(edge_b))
        & straddles(edge_a, edge_b)
        & straddles(edge_b, edge_a)
    )
