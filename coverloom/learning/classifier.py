"""A trained model and the metadata needed for inference: feature order and class names."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    pandas_udf,
    transform,
    when,
    zip_with,
)

from coverloom.errors import MissingInputError
from coverloom.functions.spectral import INDICES
from coverloom.functions.values import class_code, class_name, is_complete
from coverloom.learning.trees import (
    Tree,
    collect_trees,
    batch_trees,
    collect_packed_trees,
    summed_votes,
    winning_classes,
)
from coverloom.operators.bands import with_indices, with_validity
from coverloom.operators.neighbourhood import texture, texture_columns
from coverloom.runtime import checkpoint
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import require_columns
from coverloom.vocabulary import CLASSES, NIR

TRAINING_ROWS_PER_TASK = 250_000
# Maximum number of tree nodes (about 12 bytes each) sent to each task in one pass.
NODES_PER_PASS = 10_000_000


def feature_vector(features: Sequence[str]) -> Column:
    values_sql = ", ".join(
        f"coalesce(double({name}), double('NaN'))" for name in features
    )
    return array_to_vector(expr(f"array({values_sql})"))


def score_in_batches(
    score: Callable[[np.ndarray], np.ndarray], features: Sequence[str], return_type: str
) -> Column:
    """Apply ``score`` to each batch's feature matrix in a pandas UDF. Rows with a missing feature return null."""

    @pandas_udf(return_type)
    def score_batch(*columns: pd.Series) -> pd.Series:
        results = score(np.column_stack(columns))
        return pd.Series(results if results.ndim == 1 else list(results))

    return when(
        is_complete(features),
        score_batch(*[col(name).cast("double") for name in features]),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled samples, unique by ``key`` and with no missing ``features``. ``n_rows`` is an approximate count."""

    samples: DataFrame
    n_rows: int
    features: tuple[str, ...]
    key: tuple[str, ...]
    classes: tuple[str, ...] = CLASSES

    @property
    def n_partitions(self) -> int:
        return max(1, math.ceil(self.n_rows / TRAINING_ROWS_PER_TASK))

    def codes(self) -> Column:
        return class_code("label", self.classes)

    def without_fold(self, fold_no: int, n_rows: int) -> TrainingSet:
        """Exclude fold ``fold_no``. ``n_rows`` is the approximate number of remaining samples."""
        return replace(
            self, samples=self.samples.where(col("fold_no") != fold_no), n_rows=n_rows
        )

    def vectors(self) -> DataFrame:
        """Return the ``features`` and ``label`` columns expected by MLlib.

        MLlib's bootstrap sampling depends on partitioning and row order. Both are derived only from the samples
        here, so a given seed produces the same model across clusters and retries.
        """
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(self.classes)}}
        sorted_df = self.samples.repartition(
            self.n_partitions, *self.key
        ).sortWithinPartitions(*self.key)
        label = self.codes().cast("double").alias("label", metadata=label_metadata)
        return checkpoint(
            sorted_df.select(feature_vector(self.features).alias("features"), label)
        )


@dataclass(frozen=True)
class Classifier:
    """A decision tree ensemble. See ``coverloom.learning.trees`` for the schema of ``nodes``."""

    nodes: DataFrame
    features: tuple[str, ...]
    classes: tuple[str, ...]
    parameters: dict
    location: str | None = None

    def trees(self, tree_ids: range) -> list[Tree]:
        return collect_trees(self._nodes_of(tree_ids))

    def _nodes_of(self, tree_ids: range) -> DataFrame:
        return self.nodes.where(col("tree").between(tree_ids[0], tree_ids[-1]))

    def classify(
        self, df: DataFrame, code: str = "class_code", probabilities: str | None = None
    ) -> DataFrame:
        """Add the predicted class code, and optionally an array of class probabilities, without a shuffle.

        Both are null for rows with a missing feature. A model that is too large to send to every task is evaluated
        in multiple passes over the data, loading one batch of trees per pass.
        """
        require_columns(df, self.features, "the model's features")
        first_batch, *remaining_batches = tree_batches = batch_trees(
            self.nodes, NODES_PER_PASS
        )
        if probabilities is None and not remaining_batches:
            predict_fn = partial(
                winning_classes, collect_packed_trees(self._nodes_of(first_batch))
            )
            return df.withColumn(
                code, score_in_batches(predict_fn, self.features, "int")
            )

        df = df.withColumn("class_votes", self._votes(first_batch))
        for batch in remaining_batches:
            df = checkpoint(df)
            df = df.withColumn(
                "class_votes", zip_with("class_votes", self._votes(batch), operator.add)
            )
        output_cols = {
            code: (array_position("class_votes", array_max("class_votes")) - 1).cast(
                "int"
            )
        }
        if probabilities:
            output_cols[probabilities] = transform(
                "class_votes", lambda votes: votes / tree_batches[-1].stop
            )
        return df.withColumns(output_cols).drop("class_votes")

    def _votes(self, tree_ids: range) -> Column:
        vote_fn = partial(summed_votes, collect_packed_trees(self._nodes_of(tree_ids)))
        return score_in_batches(vote_fn, self.features, "array<double>")

    def name_classes(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a column with the predicted class name."""
        return self.classify(df, name).withColumn(name, class_name(name, self.classes))

    def save(self, release: Release) -> Classifier:
        release.write("model", self.nodes)
        release.notes["model"] = {
            "features": self.features,
            "classes": self.classes,
            "parameters": self.parameters,
        }
        return replace(self, location=release.path("model"))

    @classmethod
    def is_stored(cls, output: Output) -> bool:
        return "model" in output.notes()

    @classmethod
    def load(cls, output: Output) -> Classifier:
        """Load the most recently published model from ``output``."""
        for release in reversed(output.releases()):
            if metadata := release.notes.get("model"):
                features = tuple(metadata["features"])
                classes = tuple(metadata["classes"])
                return cls(
                    release.read("model"),
                    features,
                    classes,
                    metadata["parameters"],
                    release.path("model"),
                )
        raise MissingInputError(f"No model has been saved in {output.path}")


def _with_features(
    pixels: DataFrame, features: Sequence[str], image: Sequence[str]
) -> DataFrame:
    missing_features = set(features) - set(pixels.columns)
    if image and missing_features.intersection(texture_columns(NIR)):
        pixels = pixels.join(
            texture(pixels, image, NIR).hint("merge"), [*image, "cx", "cy"]
        )
    return with_indices(pixels) if missing_features.intersection(INDICES) else pixels


def classify_pixels(
    pixels: DataFrame,
    model: Classifier,
    positive_only: bool = False,
    image: Sequence[str] = (),
) -> DataFrame:
    """Add ``classified`` and ``class_code`` columns, computing spectral indices if the model needs them.

    Texture is also computed as needed, given whole images on the metre grid and their key columns in ``image``.
    Pixels with a missing feature are left unclassified. With ``positive_only``, so are pixels with any band <= 0.
    """
    predictions = model.classify(_with_features(pixels, model.features, image))
    if positive_only:
        predictions = with_validity(predictions).withColumn(
            "class_code", expr("if(is_valid, class_code, NULL)")
        )
    return predictions.selectExpr(
        *pixels.columns, "class_code IS NOT NULL AS classified", "class_code"
    )
