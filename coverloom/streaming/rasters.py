"""Streaming progress tracking for exported raster files as their blocks arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from coverloom.operators.blocks import BLOCK_KEY, EXPECTED_BLOCKS, with_defects
from coverloom.operators.joins import KeyFilter
from coverloom.runtime import checkpoint
from coverloom.sources.outputs import Output, Release
from coverloom.sources.state import StateTable, write_tables
from coverloom.streaming.runner import TableLoader, publish_batches

COUNTS = ("n_sound", "n_damaged", "n_repeated")


@dataclass(frozen=True)
class RasterProgressJob:
    """Track the ingestion progress of the files in ``rasters``.

    ``blocks`` records received blocks without their cell data, and ``quarantine`` stores each invalid block once.
    ``progress`` is upserted per file. A file is appended to ``ready`` only in the batch that completes it.
    """

    output: Output
    rasters: TableLoader

    TABLES = BLOCKS, QUARANTINE, PROGRESS, READY = (
        StateTable("blocks", "raster_id"),
        StateTable("quarantine"),
        StateTable("progress", unique_by=("raster_id",)),
        StateTable("ready"),
    )

    def start(self, blocks: DataFrame, interval: str | None = None) -> StreamingQuery:
        return publish_batches(blocks, self.output, self._write, self.TABLES, interval)

    def _write(self, batch: DataFrame, release: Release) -> None:
        raster_ids = KeyFilter.of(batch, "raster_id")
        block_records = with_defects(
            batch, raster_ids.apply(self.rasters())
        ).selectExpr(
            *BLOCK_KEY,
            f"{EXPECTED_BLOCKS} AS n_expected",
            "defect",
            "if(defect IS NULL, NULL, cells) AS cells",
            "1L AS n_new",
            "0L AS n_known",
        )
        if self.output.has("blocks"):
            stored = self.BLOCKS.read(self.output, raster_ids).withColumnRenamed(
                "n_rows", "n_known"
            )
            block_records = block_records.unionByName(
                stored.withColumn("n_new", lit(0)), allowMissingColumns=True
            )
        max_exprs = [
            F.max(name).alias(name) for name in ("n_expected", "defect", "cells")
        ]
        sum_exprs = [F.sum(name).alias(name) for name in ("n_new", "n_known")]
        blocks = checkpoint(
            block_records.groupBy(*BLOCK_KEY).agg(*max_exprs, *sum_exprs)
        )

        progress = blocks.groupBy("raster_id").agg(
            expr("count_if(defect IS NULL) AS n_sound"),
            count("defect").alias("n_damaged"),
            expr("sum(n_new + n_known - 1) AS n_repeated"),
            expr(
                "count_if(defect IS NULL) = max(n_expected) AND max(defect IS NULL AND n_known = 0) AS got_ready"
            ),
        )
        new_invalid_blocks = blocks.filter("defect IS NOT NULL AND n_known = 0")
        updates = {
            self.BLOCKS: blocks.filter("n_new > 0").selectExpr(
                *BLOCK_KEY, "defect", "n_new AS n_rows"
            ),
            self.QUARANTINE: new_invalid_blocks.selectExpr(
                *BLOCK_KEY, "cells", "defect AS reason"
            ),
            self.PROGRESS: progress.drop("got_ready"),
            self.READY: progress.filter("got_ready").select("raster_id"),
        }
        write_tables(release, updates)

    def read(self) -> DataFrame:
        """Return each file's expected, valid, invalid and duplicate block counts, and whether it is complete."""
        expected = self.rasters().selectExpr(
            "raster_id", f"{EXPECTED_BLOCKS} AS n_expected"
        )
        progress = expected.join(self.PROGRESS.read(self.output), "raster_id", "left")
        return progress.fillna(0, list(COUNTS)).selectExpr(
            "*", "n_sound = n_expected AS is_complete"
        )
