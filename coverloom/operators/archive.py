"""Deduplicated archive of valid scene pixels, partitioned by acquisition year."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, when, year

from coverloom.operators.joins import KeyFilter, LookupTable
from coverloom.runtime import run_in_parallel, materialize_table
from coverloom.sources.outputs import Output
from coverloom.vocabulary import BANDS, OBSERVATION_KEY


class SceneArchive:
    """Manages the ``archive`` and ``quarantine`` tables and the per-load audit counts in ``receipts``."""

    def __init__(self, output: Output):
        self.output = output

    def load(self, pixels: DataFrame, scenes: DataFrame) -> DataFrame:
        """Append incoming rows that are not already stored, and return reconciliation counts for every scene.

        ``n_received`` and ``n_repeated`` count rows in this batch; ``n_rejected`` and ``n_loaded`` count rows
        in the stored tables.
        """
        scene_years = scenes.select("scene_id", year("acquired_at").alias("obs_year"))
        deduplicated = materialize_table(_deduplicate_with_counts(pixels), "delivery")
        accepted, rejected = _split_valid_and_quarantined(
            deduplicated.drop("n_copies"), scene_years
        )
        if self.output.has("archive"):
            scene_filter = KeyFilter.of(deduplicated, "scene_id")
            accepted = accepted.join(
                scene_filter.apply(self.output.read("archive")),
                list(OBSERVATION_KEY),
                "anti",
            )
            rejected = rejected.join(
                scene_filter.apply(self.output.read("quarantine")),
                list(OBSERVATION_KEY),
                "anti",
            )

        with self.output.append() as release:
            writes = [
                partial(
                    release.write,
                    "archive",
                    accepted.sortWithinPartitions("obs_year", "scene_id"),
                    ["obs_year"],
                ),
                partial(release.write, "quarantine", rejected),
                partial(release.write, "receipts", _build_receipts(deduplicated)),
            ]
            run_in_parallel(self.output.spark, writes)

        summary = scene_years.join(release.read("receipts"), "scene_id", "full")
        for table, count_col in (("quarantine", "n_rejected"), ("archive", "n_loaded")):
            stored_counts = (
                self.output.read(table)
                .groupBy("scene_id")
                .agg(count("*").alias(count_col))
            )
            summary = summary.join(stored_counts, "scene_id", "left")
        return summary.fillna(0, ["n_received", "n_repeated", "n_rejected", "n_loaded"])

    def read(self, years: Sequence[int]) -> DataFrame:
        """Read the archived pixels for the given acquisition years. Other partitions are pruned."""
        return (
            self.output.read("archive")
            .filter(col("obs_year").isin(*years))
            .drop("obs_year")
        )


def _deduplicate_with_counts(pixels: DataFrame) -> DataFrame:
    """Deduplicate by observation key and count occurrences in ``n_copies``. This is the batch's only shuffle."""
    first_values = [
        first(name).alias(name)
        for name in pixels.columns
        if name not in OBSERVATION_KEY
    ]
    return pixels.groupBy(*OBSERVATION_KEY).agg(
        *first_values, count("*").alias("n_copies")
    )


def _split_valid_and_quarantined(
    pixels: DataFrame, scene_years: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split pixels into valid rows to archive and rejected rows with a ``reason``."""
    reason = when(col("obs_year").isNull(), "unknown_scene").when(
        coalesce(*BANDS).isNull(), "no_band_values"
    )
    with_year = LookupTable.of(scene_years).join(
        pixels, ["scene_id"], "left", spread_by=["gx", "gy"]
    )
    validated = with_year.withColumn("reason", reason)
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def _build_receipts(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.groupBy("scene_id").agg(
        F.sum("n_copies").alias("n_received"),
        F.sum(col("n_copies") - 1).alias("n_repeated"),
    )
