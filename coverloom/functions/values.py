"""Null handling, class encoding and other column helpers. Internally, missing values are always null, never NaN."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    when,
)

from coverloom.vocabulary import BANDS, CLASSES, REFLECTANCE_SCALE


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def explode_range(size_sql: str) -> Column:
    """Generate one row per integer from 0 to n - 1, where n is the value of ``size_sql`` and must be positive."""
    return explode(sequence(lit(0), expr(size_sql).cast("int") - 1))


def nan_to_null(columns: Sequence[str] = BANDS) -> list[Column]:
    """Replace NaN with null, preserving column names."""
    return [expr(f"nanvl({name}, NULL) AS {name}") for name in columns]


def is_complete(columns: Sequence[str] = BANDS) -> Column:
    """Check that none of the columns is null or NaN. The result is never null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in columns)
    )


def count_where(condition: str, columns: Sequence[str] = BANDS) -> Column:
    """Count the columns in each row that satisfy ``condition``, a SQL template with ``{0}`` for the column name."""
    return expr(" + ".join(f"if({condition.format(name)}, 1, 0)" for name in columns))


def scale_to_reflectance(bands: Sequence[str] = BANDS) -> list[Column]:
    """Scale raw scene values to reflectance, preserving column names."""
    return [expr(f"{band} / {REFLECTANCE_SCALE}D AS {band}") for band in bands]


def is_class_code(code_col: str, classes: Sequence[str] = CLASSES) -> Column:
    return col(code_col).between(0, len(classes) - 1)


def class_name(code_col: str | Column, classes: Sequence[str] = CLASSES) -> Column:
    """Map a class code to its name, or to null if the code is out of range."""
    return get(lit(list(classes)), code_col)


def class_code(label_col: str, classes: Sequence[str] = CLASSES) -> Column:
    """Map a class name to its code, or to null if there is no exact match."""
    position = array_position(lit(list(classes)), col(label_col))
    return when(position > 0, position - 1).cast("int")
