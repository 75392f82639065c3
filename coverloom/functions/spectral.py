"""Spectral indices computed from reflectance bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coverloom.vocabulary import BLUE, GREEN, NIR, RED, SWIR

# Soil brightness correction factor for SAVI.
SOIL_FACTOR = 0.5

# (numerator, denominator) for each index, in the order the indices are appended to an image.
_RATIOS = {
    "ndvi": (f"{NIR} - {RED}", f"{NIR} + {RED}"),
    "savi": (
        f"{1 + SOIL_FACTOR}D * ({NIR} - {RED})",
        f"{NIR} + {RED} + {SOIL_FACTOR}D",
    ),
    "mndwi": (f"{GREEN} - {SWIR}", f"{GREEN} + {SWIR}"),
    "ndbi": (f"{SWIR} - {NIR}", f"{SWIR} + {NIR}"),
    "bsi": (
        f"({SWIR} + {RED}) - ({NIR} + {BLUE})",
        f"({SWIR} + {RED}) + ({NIR} + {BLUE})",
    ),
}
INDICES = tuple(_RATIOS)
INDEX_BANDS = (BLUE, GREEN, RED, NIR, SWIR)


def clipped_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two SQL expressions, clipped to [-1, 1].

    Dividing a non-zero value by zero returns its sign. The result is null for 0 / 0 and for null or NaN inputs.
    """
    num_sql = f"({numerator})"
    denom_sql = f"({denominator})"
    return expr(f"""CASE WHEN nanvl({num_sql} + {denom_sql}, NULL) IS NULL THEN NULL
                 WHEN {denom_sql} != 0 THEN least(greatest({num_sql} / {denom_sql}, -1D), 1D)
                 WHEN {num_sql} != 0 THEN sign({num_sql}) END""")


def spectral_index(name: str) -> Column:
    """Compute one of ``INDICES``, clipped to [-1, 1]."""
    return clipped_ratio(*_RATIOS[name]).alias(name)


def unclipped_index(name: str) -> Column:
    """Compute one of ``INDICES`` without clipping. The result is null if the denominator is zero."""
    numerator, denominator = _RATIOS[name]
    return expr(f"try_divide({numerator}, {denominator})").alias(name)
