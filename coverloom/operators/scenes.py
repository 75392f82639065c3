"""Scene selection and cloud masking."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coverloom.operators.areas import footprint_tiles
from coverloom.operators.bands import select_bands
from coverloom.operators.joins import KeyFilter, LookupTable
from coverloom.runtime import repartition_adaptive, get_shuffle_partitions
from coverloom.vocabulary import OBSERVATION_KEY

# Acquisition periods for the two annual composites (start inclusive, end exclusive).
PERIODS = (("2019-01-01", "2019-12-30"), ("2024-01-01", "2024-12-15"))
# Maximum cloud cover percentage for a usable scene (exclusive).
MAX_CLOUDY_PCT = 2.0
# Minimum cloud score for a clear pixel (inclusive).
MIN_CLEAR_SCORE = 0.60


def utc_literal(timestamp: str) -> Column:
    """Convert an ISO date or timestamp to a literal comparable with the tables' timezone-naive UTC timestamps."""
    return lit(timestamp).cast("timestamp_ntz")


@dataclass(frozen=True)
class SceneCriteria:
    """Criteria for including scenes and pixels in a composite. Null cloud metrics are always rejected."""

    periods: tuple[tuple[str, str], ...] = PERIODS
    max_cloudy_pct: float = MAX_CLOUDY_PCT
    min_clear_score: float = MIN_CLEAR_SCORE

    @property
    def years(self) -> list[int]:
        years = set()
        for start, end in self.periods:
            inclusive_end = datetime.fromisoformat(end) - timedelta.resolution
            years.update(
                range(datetime.fromisoformat(start).year, inclusive_end.year + 1)
            )
        return sorted(years)

    def for_year(self, year: int) -> SceneCriteria:
        """Return a copy with the periods clipped to one calendar year."""
        clipped = [
            (max(start, f"{year}-01-01"), min(end, f"{year + 1}-01-01"))
            for start, end in self.periods
        ]
        return replace(
            self, periods=tuple((start, end) for start, end in clipped if start < end)
        )

    def in_period(self, scenes: DataFrame) -> DataFrame:
        """Filter to scenes acquired in any of the periods and add ``obs_year``."""
        acquired_at = col("acquired_at")
        condition = lit(False)
        for start, end in self.periods:
            condition |= (acquired_at >= utc_literal(start)) & (
                acquired_at < utc_literal(end)
            )
        return scenes.filter(condition).withColumn("obs_year", F.year(acquired_at))

    def has_few_clouds(self) -> Column:
        return col("cloudy_pct").isNotNull() & (col("cloudy_pct") < self.max_cloudy_pct)

    def select(self, scenes: DataFrame) -> DataFrame:
        """Filter scenes by acquisition period and cloud cover, and add ``obs_year``."""
        return self.in_period(scenes).filter(self.has_few_clouds())


def join_cloud_scores(
    pixels: DataFrame,
    scores: DataFrame,
    scenes: DataFrame | None = None,
    partition_by_cell: bool = False,
    score: str = "cs_cdf",
    merge: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Return one row per distinct pixel with its ``score``, or null if unmatched. ``merge`` aggregates duplicates.

    Pixels and scores are unioned and grouped by scene and cell. This deduplicates and joins both sides in a
    single shuffle, with map-side partial aggregation and no hot keys. If ``scenes`` is given, rows are
    filtered to those scenes before the shuffle, and the other scene columns are added to the result.

    With ``partition_by_cell``, all scenes for a cell go to one partition, so grouping the result by cell needs no
    further shuffle. Deduplication then happens only after the shuffle, and each cell's stack must fit in one task.
    """
    agg_funcs = {
        name: merge for name in pixels.columns if name not in OBSERVATION_KEY
    } | {score: F.max, "is_pixel": F.max}
    unioned = pixels.withColumn("is_pixel", lit(True)).unionByName(
        scores.select(*OBSERVATION_KEY, score), allowMissingColumns=True
    )
    if scenes is not None:
        unioned = LookupTable.of(scenes).join(
            unioned, ["scene_id"], spread_by=["gx", "gy"]
        )
    if partition_by_cell:
        # Partial and final aggregation now buffer rows in the same task, so double the partition count.
        unioned = repartition_adaptive(
            unioned, 2 * get_shuffle_partitions(pixels.sparkSession), "gx", "gy"
        )
    group_keys = [name for name in unioned.columns if name not in agg_funcs]
    joined = unioned.groupBy(*group_keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    return joined.filter("is_pixel").drop("is_pixel")


def is_clear(min_clear_score: float = MIN_CLEAR_SCORE) -> Column:
    """Return whether a row's cloud score meets the threshold. The result is never null."""
    return col("cs_cdf").isNotNull() & (col("cs_cdf") >= min_clear_score)


def filter_clear_pixels(
    pixels: DataFrame,
    scores: DataFrame,
    scenes: DataFrame | None = None,
    min_clear_score: float = MIN_CLEAR_SCORE,
    partition_by_cell: bool = False,
) -> DataFrame:
    """Return distinct pixels whose cloud score meets the threshold; see ``join_cloud_scores``."""
    return join_cloud_scores(
        pixels, scores.filter(is_clear(min_clear_score)), scenes, partition_by_cell
    ).filter("cs_cdf IS NOT NULL")


def get_clear_pixels_for_scenes(
    scenes: DataFrame,
    pixels: DataFrame,
    scores: DataFrame,
    min_clear_score: float,
    partition_by_cell: bool = False,
) -> DataFrame:
    """Return the clear pixels of ``scenes`` with ``obs_year``. Predicate pushdown skips other scenes' row groups."""
    scene_filter = KeyFilter.of(scenes, "scene_id").condition
    scene_years = scenes.select("scene_id", "obs_year")
    pixels = select_bands(pixels, OBSERVATION_KEY).filter(scene_filter)
    scores = scores.filter(scene_filter)
    return filter_clear_pixels(
        pixels, scores, scene_years, min_clear_score, partition_by_cell
    )


def stack_depth_upper_bound(scenes: DataFrame) -> int:
    """Return an upper bound on the number of scenes covering any one cell, using only their footprints."""
    tile_counts = (
        footprint_tiles(scenes.select("footprint")).groupBy("tile_x", "tile_y").count()
    )
    return tile_counts.selectExpr("coalesce(max(count), 0)").first()[0]
