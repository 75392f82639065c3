"""Interpolation kernels over a flattened square window of source cells.

The array column ``plane`` holds the window in row-major order, with null for nodata cells. Columns ``u`` and
``v`` give the sample point's offset, in cells, from the window's left and top edges. Every kernel returns null
if and only if the cell containing the point is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, get, lit, try_divide, when

from coverloom.functions.values import total


@dataclass(frozen=True)
class Kernel:
    """``per_point`` defines columns shared by all bands; ``value`` uses them to interpolate one band's ``plane``."""

    per_point: dict[str, Column]
    value: Column


def own_value() -> Column:
    """Return the value of the cell containing the sample point."""
    return get("plane", col("own"))


def _flat_index(u: Column, v: Column, side: int) -> Column:
    return (floor(v) * side + floor(u)).cast("int")


def _tap(col_offset: Column | int, row_offset: Column | int, side: int) -> Column:
    """Return the value at an offset from the nearest cell whose centre is above and left of the sample point."""
    return get("plane", col("corner") + (row_offset * side + col_offset))


def _cubic_convolution_weights(fraction: Column) -> list[Column]:
    """Return Keys' cubic convolution weights (a = -0.5) for the taps at offsets -1, 0, 1 and 2."""
    return [
        ((-0.5 * fraction + 1) * fraction - 0.5) * fraction,
        (1.5 * fraction - 2.5) * fraction * fraction + 1,
        ((-1.5 * fraction + 2) * fraction + 0.5) * fraction,
        (0.5 * fraction - 0.5) * fraction * fraction,
    ]


def nearest(side: int) -> Kernel:
    return Kernel({"own": _flat_index(col("u"), col("v"), side)}, own_value())


def bilinear(side: int) -> Kernel:
    """Build a bilinear kernel with weights renormalised over the non-null cells.

    Averaging differences from the containing cell keeps a constant band exactly constant.
    """
    u, v = col("u") - 0.5, col("v") - 0.5
    per_point = {
        "corner": _flat_index(u, v, side),
        "fraction_u": u - floor(u),
        "fraction_v": v - floor(v),
    }

    fraction_u = col("fraction_u")
    fraction_v = col("fraction_v")
    nearest_value = own_value().cast("double")
    taps = [
        (_tap(col_offset, row_offset, side), col_weight * row_weight)
        for row_offset, row_weight in enumerate((1 - fraction_v, fraction_v))
        for col_offset, col_weight in enumerate((1 - fraction_u, fraction_u))
    ]
    weighted_diff_sum = total(
        coalesce(weight * (value - nearest_value), lit(0.0)) for value, weight in taps
    )
    weight_sum = total(
        when(value.isNull(), 0.0).otherwise(weight) for value, weight in taps
    )
    return Kernel(
        nearest(side).per_point | per_point,
        nearest_value + try_divide(weighted_diff_sum, weight_sum),
    )


def bicubic(side: int) -> Kernel:
    """Build a cubic convolution kernel that falls back to bilinear if any cell less than two cells away is null."""
    fallback = bilinear(side)
    per_point, taps = dict(fallback.per_point), {}
    for axis in "uv":
        fraction = per_point[f"fraction_{axis}"]
        weights = {
            f"weight_{axis}{i}": weight
            for i, weight in enumerate(_cubic_convolution_weights(fraction))
        }
        # Exclude the last tap when the point is aligned with cell centres, as it is then exactly two cells away.
        per_point |= weights | {f"last_{axis}": when(fraction == 0, 1).otherwise(2)}
        taps[axis] = list(zip((-1, 0, 1, col(f"last_{axis}")), map(col, weights)))

    convolved = total(
        row_weight
        * total(
            weight * _tap(col_offset, row_offset, side)
            for col_offset, weight in taps["u"]
        )
        for row_offset, row_weight in taps["v"]
    )
    return Kernel(per_point, coalesce(convolved, fallback.value))


METHODS = {"nearest": nearest, "bilinear": bilinear, "bicubic": bicubic}
