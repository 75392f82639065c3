"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as plain DuckDB SQL over views named after the input tables. These
brute-force reference queries favour clarity and share no logic with the jobs; the tests compare their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from coverloom.vocabulary import BANDS


def format_per_band(
    template: str, bands: Sequence[str] = BANDS, separator: str = ", "
) -> str:
    """Format ``template`` per band: ``{b}`` is the column, ``{B}`` its name in files, ``{n}`` its 1-based index."""
    return separator.join(
        template.format(b=band, B=band.upper(), n=BANDS.index(band) + 1)
        for band in bands
    )


ALL_BANDS = format_per_band("{b}")
HAS_ALL_BANDS = format_per_band("NOT isnan({b})", separator=" AND ")
CLASS_NAMES = "['Barren', 'Builtup', 'Vegetation', 'Water']"
CLASS_TABLE = f"(SELECT unnest({CLASS_NAMES}) AS name, unnest([0, 1, 2, 3]) AS code)"
USABLE_SAMPLES = f"(SELECT DISTINCT * FROM field_samples WHERE label IN {CLASS_NAMES} AND {HAS_ALL_BANDS})"


def clipped_ratio_sql(numerator: str, denominator: str) -> str:
    return f"""CASE WHEN ({numerator}) IS NULL OR isnan({numerator}) THEN NULL
                    WHEN {denominator} = 0 THEN nullif(sign({numerator}), 0)::DOUBLE
                    ELSE greatest(-1, least(1, ({numerator}) / ({denominator}))) END"""


NDVI = clipped_ratio_sql("b8 - b4", "b8 + b4")
FIVE_INDICES = f"""
    {NDVI} AS ndvi,
    {clipped_ratio_sql("1.5 * (b8 - b4)", "b8 + b4 + 0.5")} AS savi,
    {clipped_ratio_sql("b3 - b11", "b3 + b11")} AS mndwi,
    {clipped_ratio_sql("b11 - b8", "b11 + b8")} AS ndbi,
    {clipped_ratio_sql("(b11 + b4) - (b8 + b2)", "(b11 + b4) + (b8 + b2)")} AS bsi"""


def ring_edges_sql(rings: str, keys: str, x: str = "x", y: str = "y") -> str:
    """Build a subquery that unnests the ``ring`` column of the ``rings`` relation into one row per edge."""
    return f"""(
        SELECT {keys}, ring[i].{x} AS x1, ring[i].{y} AS y1,
               ring[i % len(ring) + 1].{x} AS x2, ring[i % len(ring) + 1].{y} AS y2
        FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM {rings}))"""


def turn(x: str, y: str, edge: str = "e") -> str:
    return f"sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def covers_point_sql(x: str, y: str) -> str:
    """Build a boundary-inclusive point-in-polygon test as an aggregate over all polygon edges ``e``."""
    return f"""(
        bool_or({turn(x, y)} = 0 AND {x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                AND {y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
        OR count(*) FILTER ((e.y1 > {y}) != (e.y2 > {y})
                            AND {x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) % 2 = 1)"""


def bilinear(points: str, cells: str, keys: str, target_columns: str) -> str:
    """Build a subquery that samples ``cells`` at ``points``, given as (u, v) in source cell coordinates.

    ``own`` is the containing cell's value and ``blended`` the bilinear one. Points outside ``cells`` are dropped.
    """
    return f"""(
        SELECT {keys}, {target_columns}, any_value(own) AS own, sum(weight * value) / sum(weight) AS blended
        FROM (SELECT p.*, c.value AS own, floor(v - 0.5) + j AS r, floor(u - 0.5) + i AS c,
                     (1 - abs(floor(u - 0.5) + i + 0.5 - u)) * (1 - abs(floor(v - 0.5) + j + 0.5 - v)) AS weight
              FROM (SELECT *, floor(v) AS own_r, floor(u) AS own_c FROM {points}) p
              JOIN (SELECT {keys}, r AS own_r, c AS own_c, value FROM {cells}) c USING ({keys}, own_r, own_c),
                   range(2) across(i), range(2) down(j))
        JOIN {cells} USING ({keys}, r, c)
        GROUP BY ALL)"""


# Published transverse Mercator series coefficients for WGS 84, and the scaled rectifying radius.
_ALPHA = (
    8.377318206244698e-4,
    7.608527773572307e-7,
    1.197645503329453e-9,
    2.429170607201359e-12,
)
_BETA = (
    8.377321640579486e-4,
    5.905870152220203e-8,
    1.673482665283997e-10,
    2.164798040062706e-13,
)
_RADIUS = "(0.9996e0 * 6367449.145823415e0)"
_ECCENTRICITY = "0.08181919084262149e0"


def _kruger_series_sql(
    coefficients: Sequence[float], xi_func: str, eta_func: str
) -> str:
    terms = enumerate(coefficients, start=1)
    return " + ".join(
        f"{coeff:.15e} * {xi_func}({2 * j} * xi) * {eta_func}({2 * j} * eta)"
        for j, coeff in terms
    )


def to_utm_sql(points: str) -> str:
    """Build a subquery that adds UTM zone 43N ``easting`` and ``northing`` to ``points`` from ``lon`` and ``lat``."""
    return f"""(
        SELECT *, 500000 + {_RADIUS} * (eta + {_kruger_series_sql(_ALPHA, "cos", "sinh")}) AS easting,
               {_RADIUS} * (xi + {_kruger_series_sql(_ALPHA, "sin", "cosh")}) AS northing
        FROM (SELECT *, sinh(asinh(tan(radians(lat))) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * sin(radians(lat)))) AS t,
                     atan2(t, cos(radians(lon - 75))) AS xi,
                     atanh(sin(radians(lon - 75)) / sqrt(1 + t * t)) AS eta
              FROM {points}))"""


def from_utm_sql(points: str) -> str:
    """Build a subquery that adds the ``lon`` and ``lat`` of each (``cx``, ``cy``) cell centre to ``points``."""
    sin_lat = "tanh(psi)"
    for _ in range(7):
        sin_lat = f"tanh(psi + {_ECCENTRICITY} * atanh({_ECCENTRICITY} * {sin_lat}))"
    return f"""(
        SELECT *, degrees(asin({sin_lat})) AS lat
        FROM (SELECT *, 75 + degrees(atan2(sinh(eta1), cos(xi1))) AS lon, atanh(sin(xi1) / cosh(eta1)) AS psi
              FROM (SELECT *, xi - ({_kruger_series_sql(_BETA, "sin", "cosh")}) AS xi1,
                           eta - ({_kruger_series_sql(_BETA, "cos", "sinh")}) AS eta1
                    FROM (SELECT *, (10e0 * cy + 5) / {_RADIUS} AS xi, (10e0 * cx + 5 - 500000) / {_RADIUS} AS eta
                          FROM {points}))))"""


def metre_cells_sql(grids: str, keys: str) -> str:
    """Build a subquery of the UTM cells in and around each degree grid, with their centres as source (u, v)."""
    corners = f"""(
        SELECT *, x0 + i * width * res AS lon, y0 - j * height * res AS lat
        FROM {grids}, range(2) across(i), range(2) down(j))"""
    candidate_cells = f"""(
        SELECT {keys}, x0, y0, res, cx::INT AS cx, unnest(range(south, north))::INT AS cy
        FROM (SELECT *, unnest(range(west, east)) AS cx
              FROM (SELECT {keys}, x0, y0, res,
                           (min(easting) / 10)::INT - 3 AS west, (max(easting) / 10)::INT + 3 AS east,
                           (min(northing) / 10)::INT - 3 AS south, (max(northing) / 10)::INT + 3 AS north
                    FROM {to_utm_sql(corners)} GROUP BY ALL)))"""
    return f"(SELECT {keys}, cx, cy, (lon - x0) / res AS u, (y0 - lat) / res AS v FROM {from_utm_sql(candidate_cells)})"
