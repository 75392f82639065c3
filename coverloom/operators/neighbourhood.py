"""Focal statistics over each cell's 3x3 neighbourhood on the metre grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, expr, floor, hypot, sequence

from coverloom.operators.joins import LookupTable
from coverloom.runtime import repartition_fixed
from coverloom.vocabulary import CLASSES, TILE_KEY

TILE_SIDE = 128
# SQL predicate that matches the centre cell in a neighbourhood aggregate.
CENTRE = "(dx = 0 AND dy = 0)"


def explode_to_tiles(cells: DataFrame, side: int, rim: int = 0) -> DataFrame:
    """Assign each cell to its square tile and replicate it to every other tile within ``rim`` cells."""
    for tile_col, axis in zip(TILE_KEY, ("cx", "cy")):
        first_tile, last_tile = (
            floor((col(axis).cast("long") + offset) / side) for offset in (-rim, rim)
        )
        cells = cells.withColumn(
            tile_col, explode(sequence(first_tile, last_tile)) if rim else first_tile
        )
    return cells


def group_by_tile(
    cells: DataFrame, image: Sequence[str], side: int, rim: int = 0
) -> GroupedData:
    """Group cells by image and tile, with a halo of ``rim`` cells. Groups have at most (side + 2 * rim)**2 cells."""
    return repartition_fixed(
        explode_to_tiles(cells, side, rim), *image, *TILE_KEY
    ).groupBy(*image, *TILE_KEY)


def filter_to_neighbour_tiles(
    cells: DataFrame, centres: DataFrame, image: Sequence[str]
) -> DataFrame:
    """Filter ``cells`` to the tiles needed to compute the neighbourhoods of ``centres``."""
    tiles = (
        explode_to_tiles(centres, TILE_SIDE, rim=1).select(*image, *TILE_KEY).distinct()
    )
    return (
        LookupTable.counted(tiles)
        .join(explode_to_tiles(cells, TILE_SIDE), tiles.columns, "semi")
        .drop(*TILE_KEY)
    )


def aggregate_neighbourhoods(
    cells: DataFrame, image: Sequence[str], *aggregates: str
) -> DataFrame:
    """Evaluate SQL ``aggregates`` over the 3x3 neighbourhood of each input cell.

    ``dx`` and ``dy`` are each row's east and north offsets from the centre cell. Rows are shuffled once, into tiles
    with a one-cell halo, and are exploded ninefold only within the task that aggregates them.
    """
    offsets = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy})"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    neighbours = (
        repartition_fixed(explode_to_tiles(cells, TILE_SIDE, rim=1), *image, *TILE_KEY)
        .selectExpr("*", f"inline(array({offsets}))")
        .withColumns({"cx": expr("cx - dx"), "cy": expr("cy - dy")})
        .filter(
            f"floor(cx / {TILE_SIDE}) = tile_x AND floor(cy / {TILE_SIDE}) = tile_y"
        )
    )
    grouped = neighbours.groupBy(*image, *TILE_KEY, "cx", "cy")
    results = grouped.agg(expr(f"max({CENTRE}) AS has_row"), *map(expr, aggregates))
    return results.filter("has_row").drop("has_row", *TILE_KEY)


def texture_columns(band: str) -> list[str]:
    return [f"{band}_mean", f"{band}_std", f"{band}_range"]


def texture(pixels: DataFrame, image: Sequence[str], band: str) -> DataFrame:
    """Compute a band's count, mean, population standard deviation and range over each pixel's neighbourhood."""
    values = pixels.selectExpr(*image, "cx", "cy", f"nanvl({band}, NULL) AS value")
    statistics = ("avg(value)", "stddev_pop(value)", "max(value) - min(value)")
    aggregates = [
        f"{statistic} AS {name}"
        for statistic, name in zip(statistics, texture_columns(band))
    ]
    return aggregate_neighbourhoods(
        values, image, "int(count(value)) AS n_values", *aggregates
    )


def sobel_gradient(pixels: DataFrame, image: Sequence[str], column: str) -> DataFrame:
    """Compute the Sobel ``grad_x``, ``grad_y`` and ``magnitude``; null unless all eight neighbours have a value."""
    has_all_neighbours = f"count({column}) FILTER (WHERE NOT {CENTRE}) = 8"
    gradients = aggregate_neighbourhoods(
        pixels.select(*image, "cx", "cy", column),
        image,
        f"if({has_all_neighbours}, sum(dx * (2 - abs(dy)) * {column}), NULL) AS grad_x",
        f"if({has_all_neighbours}, sum(dy * (2 - abs(dx)) * {column}), NULL) AS grad_y",
    )
    return gradients.withColumn("magnitude", hypot("grad_x", "grad_y"))


def majority_vote(
    cells: DataFrame, image: Sequence[str], n_classes: int = len(CLASSES)
) -> DataFrame:
    """Return the most frequent ``class_code`` per neighbourhood. Ties prefer the centre's code, then the lowest."""
    counts_sql = ", ".join(
        f"count_if(class_code = {code})" for code in range(n_classes)
    )
    votes = aggregate_neighbourhoods(
        cells.select(*image, "cx", "cy", "class_code"),
        image,
        f"max(if({CENTRE}, class_code, NULL)) AS class_code",
        f"array({counts_sql}) AS votes",
    )
    mode_sql = "if(votes[class_code] = array_max(votes), class_code, array_position(votes, array_max(votes)) - 1)"
    return votes.selectExpr(
        "* EXCEPT (votes)",
        f"int({mode_sql}) AS smoothed_code",
        "int(array_max(votes)) AS n_votes",
    )
