"""Streaming jobs for scene pixels: spectral indices, cloud score joins, coverage counts and incremental composites.

Each class manages the tables of one output. ``start`` updates them from a stream, and ``read`` returns the current
result. Pixels are masked with the cloud scores available when their batch runs. Only ``CloudScoreJoinJob`` handles
late-arriving scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    count_if,
    expr,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.spectral import INDEX_BANDS, INDICES
from coverloom.functions.values import scale_to_reflectance
from coverloom.operators.bands import select_bands, with_indices
from coverloom.operators.composite import IncrementalMedianComposite, with_map_tile
from coverloom.operators.joins import KeyFilter
from coverloom.operators.scenes import (
    MIN_CLEAR_SCORE,
    SceneCriteria,
    filter_clear_pixels,
    is_clear,
    join_cloud_scores,
)
from coverloom.runtime import cached
from coverloom.sources.outputs import Output, Release
from coverloom.sources.state import StateTable, write_tables
from coverloom.streaming.runner import TableLoader, publish_batches
from coverloom.vocabulary import BANDS, OBSERVATION_KEY

# A score is joined to its pixel only if it was computed within this many hours after the pixel was sensed.
SCORE_JOIN_WINDOW_HOURS = 168


@dataclass(frozen=True)
class MaskedIndicesJob:
    """Maintain the ``indices`` table: the five spectral indices of every clear pixel, without duplicates."""

    output: Output
    min_clear_score: float = MIN_CLEAR_SCORE

    TABLE = StateTable("indices", "scene_id")

    def start(
        self, pixels: DataFrame, load_scores: TableLoader, interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch: DataFrame, release: Release) -> None:
            scene_ids = KeyFilter.of(batch, "scene_id")
            clear = filter_clear_pixels(
                batch,
                scene_ids.apply(load_scores()),
                min_clear_score=self.min_clear_score,
            )
            if self.output.has("indices"):
                clear = clear.join(
                    self.TABLE.read(self.output, scene_ids).hint("merge"),
                    list(OBSERVATION_KEY),
                    "anti",
                )
            indices = with_indices(
                clear.select(*OBSERVATION_KEY, *scale_to_reflectance(INDEX_BANDS))
            )
            self.TABLE.write(release, indices.select(*OBSERVATION_KEY, *INDICES))

        pixels = select_bands(pixels, OBSERVATION_KEY, INDEX_BANDS)
        return publish_batches(pixels, self.output, write_batch, [self.TABLE], interval)

    def read(self) -> DataFrame:
        return self.TABLE.read(self.output)


@dataclass(frozen=True)
class CloudScoreJoinJob:
    """Join the pixel and cloud score streams, whose records may arrive in either order.

    An observation is written to ``arrivals`` once for each side of the join as it arrives. ``linked`` holds the
    matched rows whose score falls within the join window, and ``counts`` holds each batch's increments.
    """

    output: Output
    min_clear_score: float = MIN_CLEAR_SCORE
    link_hours: int = SCORE_JOIN_WINDOW_HOURS

    ARRIVALS, LINKED, COUNTS = (
        StateTable("arrivals", "scene_id"),
        StateTable("linked"),
        StateTable("counts"),
    )

    def start(
        self, pixels: DataFrame, scores: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        events = pixels.unionByName(scores, allowMissingColumns=True)
        return publish_batches(
            events,
            self.output,
            self._write,
            [self.ARRIVALS, self.LINKED, self.COUNTS],
            interval,
        )

    def _write(self, batch: DataFrame, release: Release) -> None:
        events = batch.withColumn("is_stored", lit(False))
        if self.output.has("arrivals"):
            stored = self.ARRIVALS.read(self.output, KeyFilter.of(batch, "scene_id"))
            events = events.unionByName(
                stored.selectExpr(*batch.columns, "true AS is_stored")
            )
        merged = events.groupBy(*OBSERVATION_KEY).agg(
            *[
                expr(f"max({name}) AS {name}")
                for name in batch.columns
                if name not in OBSERVATION_KEY
            ],
            expr(
                "max(if(sensed_at IS NULL, NULL, is_stored)) <=> false AS has_new_pixel"
            ),
            expr(
                "max(if(scored_at IS NULL, NULL, is_stored)) <=> false AS has_new_score"
            ),
        )
        arrivals = self.ARRIVALS.write(
            release, merged.filter("has_new_pixel OR has_new_score")
        )

        is_matched = expr(
            f"scored_at BETWEEN sensed_at AND sensed_at + INTERVAL {self.link_hours} HOURS"
        )
        counts = arrivals.groupBy("scene_id").agg(
            count_if("has_new_pixel").alias("n_pixels"),
            count_if(is_matched).alias("n_linked"),
            count_if(is_matched & is_clear(self.min_clear_score)).alias("n_clear"),
        )
        write_tables(
            release,
            {
                self.LINKED: arrivals.filter(is_matched).select(*batch.columns),
                self.COUNTS: counts,
            },
        )

    def read(self) -> DataFrame:
        """Return the total, matched, and matched-and-clear pixel counts for each scene that has pixels."""
        totals = [
            F.sum(name).alias(name) for name in ("n_pixels", "n_linked", "n_clear")
        ]
        return (
            self.output.read("counts")
            .groupBy("scene_id")
            .agg(*totals)
            .filter("n_pixels > 0")
        )


@dataclass(frozen=True)
class MonthlyCoverageJob:
    """Count received and clear pixels per month and tile of 256 by 256 cells.

    The ``seen`` table is a bitmap with one bit per pixel, packed into 64-bit words of 8 by 8 cells per scene.
    Setting a bit is idempotent, so no separate deduplication is needed. ``counts`` is upserted for the tiles
    affected by each batch.
    """

    output: Output
    min_clear_score: float = MIN_CLEAR_SCORE

    KEY = ("month_start", "tile_x", "tile_y")
    WORD = ("month_start", "scene_id", "word_x", "word_y")
    SEEN, COUNTS = StateTable("seen", "scene_id"), StateTable(
        "counts", "tile_y", unique_by=KEY
    )

    def start(
        self, pixels: DataFrame, load_scores: TableLoader, interval: str | None = None
    ) -> StreamingQuery:
        keys = pixels.selectExpr(
            *OBSERVATION_KEY, "trunc(date(sensed_at), 'month') AS month_start"
        )
        return publish_batches(
            keys,
            self.output,
            partial(self._write, load_scores),
            [self.SEEN, self.COUNTS],
            interval,
        )

    def _write(
        self, load_scores: TableLoader, batch: DataFrame, release: Release
    ) -> None:
        scene_ids = KeyFilter.of(batch, "scene_id")
        clear_scores = scene_ids.apply(load_scores()).filter(
            is_clear(self.min_clear_score)
        )
        bitmaps = self._linked_words(batch, clear_scores).selectExpr("*", "0L AS known")
        if self.output.has("seen"):
            stored = self.SEEN.read(self.output, scene_ids).selectExpr(
                *self.WORD, "pixels AS known"
            )
            bitmaps = bitmaps.unionByName(stored, allowMissingColumns=True)
        new_bits = bitmaps.groupBy(*self.WORD).agg(
            expr("coalesce(bit_or(pixels), 0L) & ~bit_or(known) AS pixels"),
            expr("coalesce(bit_or(clear), 0L) & ~bit_or(known) AS clear"),
            expr("bit_or(known) != 0 AS was_seen"),
        )
        with cached(new_bits):
            self.SEEN.write(
                release, new_bits.filter("pixels != 0").select(*self.WORD, "pixels")
            )
            self.COUNTS.write(release, self._updated_counts(new_bits))

    @staticmethod
    def _as_words(cells: DataFrame, bitmap_column: str, *keys: str) -> DataFrame:
        """Pack each scene's cells into 64-bit words in ``bitmap_column``. ``gx`` and ``gy`` become word indices."""
        bit = f"shiftleft(1L, (gy & 7) * 8 + (gx & 7)) AS {bitmap_column}"
        bits = cells.selectExpr(
            *keys, "scene_id", "shiftright(gx, 3) AS gx", "shiftright(gy, 3) AS gy", bit
        )
        return bits.groupBy(*keys, *OBSERVATION_KEY).agg(
            bit_or(bitmap_column).alias(bitmap_column)
        )

    def _linked_words(self, batch: DataFrame, clear_scores: DataFrame) -> DataFrame:
        """Return the batch's ``pixels`` and ``clear`` bitmaps per ``WORD`` key. Only packed words are shuffled.

        A pixel that appears under several months in the batch is counted in the latest one.
        """
        monthly_bitmaps = self._as_words(batch, "pixels", "month_start")
        parts = monthly_bitmaps.select(
            *OBSERVATION_KEY, struct("month_start", "pixels").alias("parts")
        )
        joined = join_cloud_scores(
            parts,
            self._as_words(clear_scores, "clear"),
            score="clear",
            merge=collect_list,
        )
        later_months_mask = "aggregate(filter(parts, other -> other > part), 0L, (bits, later) -> bits | later.pixels)"
        return (
            joined.selectExpr(
                "scene_id",
                "gx AS word_x",
                "gy AS word_y",
                "clear",
                "parts",
                "explode(parts) AS part",
            )
            .selectExpr(
                "*", "part.month_start", f"part.pixels & ~{later_months_mask} AS pixels"
            )
            .filter("pixels IS DISTINCT FROM 0")
            .selectExpr(*self.WORD, "pixels", "pixels & clear AS clear")
        )

    def _updated_counts(self, new_bits: DataFrame) -> DataFrame:
        tiled = new_bits.selectExpr(
            "*", "shiftright(word_x, 5) AS tile_x", "shiftright(word_y, 5) AS tile_y"
        )
        scene_counts = tiled.groupBy(*self.KEY, "scene_id").agg(
            expr("sum(bit_count(pixels)) AS n_pixels"),
            expr("sum(bit_count(clear)) AS n_clear"),
            expr("if(max(was_seen), 0L, 1L) AS n_scenes"),
        )
        partial_counts = scene_counts.selectExpr(
            "* EXCEPT (scene_id)", "n_pixels > 0 AS is_changed"
        )
        if self.output.has("counts"):
            stored = self.COUNTS.read(self.output, KeyFilter.of(tiled, "tile_y"))
            partial_counts = partial_counts.unionByName(
                stored, allowMissingColumns=True
            )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_pixels", "n_clear", "n_scenes")
        ]
        totals = partial_counts.groupBy(*self.KEY).agg(
            *sum_exprs, F.max("is_changed").alias("is_changed")
        )
        return totals.filter("is_changed").drop("is_changed")

    def read(self) -> DataFrame:
        return self.COUNTS.read(self.output)


@dataclass(frozen=True)
class LatestClearMosaicJob:
    """Maintain the ``mosaic`` table: each cell's latest clear observation with no null bands.

    A batch upserts only the cells for which it has a newer observation than the stored row.
    """

    output: Output
    min_clear_score: float = MIN_CLEAR_SCORE

    TABLE = StateTable("mosaic", "tile", unique_by=("gx", "gy"))

    def start(
        self, pixels: DataFrame, load_scores: TableLoader, interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch: DataFrame, release: Release) -> None:
            scores = KeyFilter.of(batch, "scene_id").apply(load_scores())
            clear = filter_clear_pixels(
                batch, scores, min_clear_score=self.min_clear_score
            )
            candidates = clear.selectExpr(*batch.columns, "false AS is_stored")
            if self.output.has("mosaic"):
                stored = self.TABLE.read(
                    self.output, KeyFilter.of(with_map_tile(batch), "tile")
                )
                candidates = candidates.unionByName(
                    stored.selectExpr(*batch.columns, "true AS is_stored")
                )
            latest_expr = F.max(
                struct("sensed_at", "scene_id", "is_stored", *BANDS)
            ).alias("winner")
            latest = (
                candidates.groupBy("gx", "gy")
                .agg(latest_expr)
                .select("gx", "gy", "winner.*")
            )
            self.TABLE.write(
                release, with_map_tile(latest.filter("NOT is_stored").drop("is_stored"))
            )

        return publish_batches(
            pixels.dropna(subset=list(BANDS)),
            self.output,
            write_batch,
            [self.TABLE],
            interval,
        )

    def read(self) -> DataFrame:
        latest = self.TABLE.read(self.output)
        return latest.select(
            "gx",
            "gy",
            "scene_id",
            to_date("sensed_at").alias("sensed_on"),
            *scale_to_reflectance(),
        )


def start_median_composite(
    pixels: DataFrame,
    load_scenes: TableLoader,
    load_scores: TableLoader,
    output: Output,
    rules: SceneCriteria = SceneCriteria(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges incoming pixels into the ``IncrementalMedianComposite`` in ``output``."""
    composite = IncrementalMedianComposite(output)

    def write_batch(batch: DataFrame, release: Release) -> None:
        keys = KeyFilter.of(batch, "scene_id")
        years = keys.apply(rules.select(load_scenes())).select("scene_id", "obs_year")
        composite.merge(
            filter_clear_pixels(
                batch, keys.apply(load_scores()), years, rules.min_clear_score
            ),
            release,
        )

    return publish_batches(
        select_bands(pixels, OBSERVATION_KEY),
        output,
        write_batch,
        composite.TABLES,
        interval,
    )
