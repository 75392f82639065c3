"""Map projections as column expressions: longitude/latitude, Web Mercator and all WGS 84 UTM zones.

UTM uses Krüger's series to fourth order (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometers"), which is accurate to well under a millimetre. A projection is a list of steps, each of which
transforms a coordinate pair. Applying them sequentially keeps the expressions small, and the same steps work
for both scalar columns and arrays of points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    atan,
    atan2,
    atanh,
    col,
    cos,
    cosh,
    degrees,
    radians,
    sin,
    sinh,
    transform,
)

from coverloom.errors import UnsupportedCrsError
from coverloom.functions.geometry import make_point
from coverloom.functions.values import total

LONLAT, WEB_MERCATOR = 4326, 3857
UTM_NORTH = range(32601, 32661)
UTM_SOUTH = range(32701, 32761)

# WGS 84 ellipsoid and UTM parameters.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING = 500_000
FALSE_NORTHING_SOUTH = 10_000_000

METRES_PER_DEGREE = EQUATORIAL_RADIUS * math.pi / 180

# Krüger's coefficients: row j holds the factors of n, n², n³ and n⁴ in the term of frequency 2j.
_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_FROM_PLANE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_TO_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_UTM_RADIUS = UTM_SCALE * EQUATORIAL_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

Point = tuple[Column, Column]
ProjectionStep = Callable[[Column, Column], Point]


@dataclass(frozen=True)
class _Projection:
    """Forward and inverse transformation steps between longitude/latitude and a CRS."""

    forward: Sequence[ProjectionStep] = ()
    inverse: Sequence[ProjectionStep] = ()


def _series(
    coefficients: Sequence[Sequence[float]], basis_fn: Callable[[int], Column]
) -> Column:
    """Evaluate the series whose j-th term is coefficient j times ``basis_fn(2 * j)``."""
    return total(
        sum(factor * _N**power for power, factor in enumerate(row, start=1))
        * basis_fn(2 * j)
        for j, row in enumerate(coefficients, start=1)
    )


def _plane_series(
    coefficients: Sequence[Sequence[float]], eta: Column, xi: Column
) -> Point:
    """Return the east and north corrections between spherical and ellipsoidal transverse Mercator coordinates."""
    return (
        _series(
            coefficients, lambda frequency: cos(frequency * xi) * sinh(frequency * eta)
        ),
        _series(
            coefficients, lambda frequency: sin(frequency * xi) * cosh(frequency * eta)
        ),
    )


def _web_mercator() -> _Projection:
    def to_metres(lon: Column, lat: Column) -> Point:
        return EQUATORIAL_RADIUS * radians(lon), EQUATORIAL_RADIUS * atanh(
            sin(radians(lat))
        )

    def to_degrees(x: Column, y: Column) -> Point:
        return degrees(x / EQUATORIAL_RADIUS), degrees(
            atan(sinh(y / EQUATORIAL_RADIUS))
        )

    return _Projection([to_metres], [to_degrees])


def _utm(meridian: int, false_northing: int) -> _Projection:
    def to_isometric(lon: Column, lat: Column) -> Point:
        sin_lat = sin(radians(lat))
        return radians(lon - meridian), atanh(sin_lat) - _ECCENTRICITY * atanh(
            _ECCENTRICITY * sin_lat
        )

    def to_transverse(delta_lon: Column, isometric_lat: Column) -> Point:
        return atanh(sin(delta_lon) / cosh(isometric_lat)), atan2(
            sinh(isometric_lat), cos(delta_lon)
        )

    def to_metres(eta: Column, xi: Column) -> Point:
        delta_eta, delta_xi = _plane_series(_TO_PLANE, eta, xi)
        return FALSE_EASTING + _UTM_RADIUS * (
            eta + delta_eta
        ), false_northing + _UTM_RADIUS * (xi + delta_xi)

    def to_normalised(easting: Column, northing: Column) -> Point:
        return (easting - FALSE_EASTING) / _UTM_RADIUS, (
            northing - false_northing
        ) / _UTM_RADIUS

    def to_spherical(eta: Column, xi: Column) -> Point:
        delta_eta, delta_xi = _plane_series(_FROM_PLANE, eta, xi)
        return eta - delta_eta, xi - delta_xi

    def to_conformal(eta: Column, xi: Column) -> Point:
        return atan2(sinh(eta), cos(xi)), asin(sin(xi) / cosh(eta))

    def to_degrees(delta_lon: Column, conformal_lat: Column) -> Point:
        latitude = conformal_lat + _series(
            _TO_LATITUDE, lambda frequency: sin(frequency * conformal_lat)
        )
        return meridian + degrees(delta_lon), degrees(latitude)

    return _Projection(
        [to_isometric, to_transverse, to_metres],
        [to_normalised, to_spherical, to_conformal, to_degrees],
    )


SUPPORTED_CODES = (LONLAT, WEB_MERCATOR, *UTM_NORTH, *UTM_SOUTH)


def require_supported(epsg: int) -> None:
    if epsg not in SUPPORTED_CODES:
        raise UnsupportedCrsError(
            f"EPSG:{epsg} is not supported; use 4326, 3857 or a WGS 84 UTM zone"
        )


def _projection(epsg: int) -> _Projection:
    require_supported(epsg)
    if epsg == LONLAT:
        return _Projection()
    if epsg == WEB_MERCATOR:
        return _web_mercator()
    return _utm(
        meridian=6 * (epsg % 100) - 183,
        false_northing=FALSE_NORTHING_SOUTH if epsg in UTM_SOUTH else 0,
    )


def _steps(source_epsg: int, target_epsg: int) -> list[ProjectionStep]:
    steps = [*_projection(source_epsg).inverse, *_projection(target_epsg).forward]
    return [] if source_epsg == target_epsg else steps


def _transform_points(points: Column, step: ProjectionStep) -> Column:
    return transform(points, lambda point: make_point(*step(point.x, point.y)))


def project_points(points: Column, source_epsg: int, target_epsg: int) -> Column:
    """Reproject an ``array<struct<x, y>>`` from the source CRS to the target CRS."""
    for step in _steps(source_epsg, target_epsg):
        points = _transform_points(points, step)
    return points


def with_projected(
    df: DataFrame,
    coord_cols: tuple[str, str],
    source_epsg: int,
    target_epsg: int,
    into: tuple[str, str],
) -> DataFrame:
    """Reproject ``coord_cols`` from the source CRS to the target CRS, storing the result in the ``into`` columns."""
    df = df.withColumns(dict(zip(into, map(col, coord_cols))))
    for step in _steps(source_epsg, target_epsg):
        df = df.withColumns(dict(zip(into, step(*map(col, into)))))
    return df
