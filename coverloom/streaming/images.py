"""Streaming classification of image pixels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverloom.learning.classifier import Classifier, classify_pixels
from coverloom.sources.outputs import Output, Release
from coverloom.sources.state import StateTable
from coverloom.streaming.runner import publish_batches
from coverloom.vocabulary import BANDS


@dataclass(frozen=True)
class PixelClassificationJob:
    """Classify a pixel stream into the ``classes`` table.

    Each micro-batch is classified as a static DataFrame, so models of any size are supported.
    """

    output: Output

    CLASSES = StateTable("classes")

    def start(
        self, pixels: DataFrame, model: Classifier, interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch: DataFrame, release: Release) -> None:
            self.CLASSES.write(release, classify_pixels(batch, model).drop(*BANDS))

        return publish_batches(
            pixels, self.output, write_batch, [self.CLASSES], interval
        )

    def read(self) -> DataFrame:
        return self.CLASSES.read(self.output)
