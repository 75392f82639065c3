"""A small convolutional network that classifies each pixel from its surrounding 5x5 patch.

Spark extracts patches from image tiles and hash-partitions them into shards. In every epoch, each shard runs
minibatch gradient descent from the current weights, and the resulting weights are averaged (McMahan et al. 2017,
"Communication-efficient learning of deep networks from decentralized data"). The driver collects only weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructType

from coverloom.operators.neighbourhood import group_by_tile, explode_to_tiles
from coverloom.operators.sampling import SEED
from coverloom.runtime import cached, create_local_df
from coverloom.vocabulary import BANDS, CLASSES, TILE_KEY

PATCH_RADIUS = 2
PATCH_SHAPE = (5, 5, len(BANDS))
TILE_SIDE = 96
# Clip standardised inputs to this many standard deviations so that glint cannot destabilise a gradient step.
INPUT_LIMIT = 6.0
MIN_SHARDS = 4
PATCHES_PER_SHARD = 4_000

# One matrix per layer, with the bias in the last row: two 3x3 convolutions followed by the output layer.
Weights = list[np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    filters: tuple[int, int] = (16, 32)
    epochs: int = 6
    steps_per_epoch: int = 120
    batch_size: int = 64
    learning_rate: float = 0.02
    momentum: float = 0.9
    seed: int = SEED


def _extract_patches(
    tile: pd.DataFrame, centres: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patches around ``centres`` and a non-empty mask. NaNs are imputed with the patch's band mean."""
    west = tile["cx"].min() - PATCH_RADIUS
    south = tile["cy"].min() - PATCH_RADIUS
    shape = (
        tile["cx"].max() - west + PATCH_RADIUS + 1,
        tile["cy"].max() - south + PATCH_RADIUS + 1,
        len(BANDS),
    )
    raster = np.full(shape, np.nan, dtype=np.float32)
    raster[tile["cx"] - west, tile["cy"] - south] = (
        tile[list(BANDS)].to_numpy().clip(-INPUT_LIMIT, INPUT_LIMIT)
    )
    patch_origins = (
        centres["cx"] - west - PATCH_RADIUS,
        centres["cy"] - south - PATCH_RADIUS,
        0,
    )
    patches = sliding_window_view(raster, PATCH_SHAPE)[patch_origins]
    valid_mask = ~np.isnan(patches)
    means = np.nansum(patches, axis=(1, 2), keepdims=True) / np.maximum(
        valid_mask.sum(axis=(1, 2), keepdims=True), 1
    )
    return np.where(valid_mask, patches, means.astype(np.float32)), valid_mask.any(
        axis=(1, 2, 3)
    )


def forward(
    weights: Weights, patches: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return each layer's input matrix and the class probabilities."""
    activations = sliding_window_view(patches, (3, 3), axis=(1, 2))
    inputs = []
    for layer in weights:
        inputs.append(activations.reshape(-1, len(layer) - 1))
        scores = inputs[-1] @ layer[:-1] + layer[-1]
        activations = np.maximum(scores, 0)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return inputs, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def compute_gradients(
    weights: Weights, patches: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation."""
    inputs, delta = forward(weights, patches)
    delta[np.arange(len(labels)), labels] -= 1
    grads = []
    for layer, activations in zip(weights[::-1], inputs[::-1]):
        delta = delta.reshape(len(activations), -1)
        grads.append(
            np.vstack([activations.T @ delta, delta.sum(axis=0)]) / len(labels)
        )
        delta = (delta @ layer[:-1].T) * (activations > 0)
    return grads[::-1]


def _train_shard_epoch(
    shard: pd.DataFrame, weights: Weights, settings: NetworkSettings, epoch: int
) -> pd.DataFrame:
    """Train on one shard for one epoch with random rotation augmentation. Return one row per weight."""
    shard = shard.sort_values(["code", "patch"])
    patches = np.frombuffer(b"".join(shard["patch"]), np.float32).reshape(
        -1, *PATCH_SHAPE
    )
    labels = shard["code"].to_numpy()
    rng = np.random.default_rng([settings.seed, epoch, shard["shard"].iloc[0]])
    learning_rate = settings.learning_rate * (1 - epoch / settings.epochs)
    velocities = [np.zeros_like(layer) for layer in weights]
    for _ in range(settings.steps_per_epoch):
        batch = rng.integers(len(labels), size=settings.batch_size)
        grads = compute_gradients(
            weights,
            np.rot90(patches[batch], rng.integers(4), axes=(1, 2)),
            labels[batch],
        )
        velocities = [
            settings.momentum * velocity - learning_rate * grad
            for velocity, grad in zip(velocities, grads)
        ]
        weights = [layer + velocity for layer, velocity in zip(weights, velocities)]
    flat_weights = np.concatenate([layer.ravel() for layer in weights])
    return pd.DataFrame(
        {
            "position": np.arange(len(flat_weights)),
            "weight": flat_weights,
            "n_patches": len(labels),
        }
    )


def labelled_patches(
    pixels: DataFrame, samples: DataFrame, image: Sequence[str]
) -> DataFrame:
    """Return each sample's ``patch`` and class ``code``. Every sample must exist in the standardised ``pixels``."""
    tile_key = [*image, *TILE_KEY]
    centres = explode_to_tiles(samples.select(*image, "cx", "cy", "code"), TILE_SIDE)
    tiles = explode_to_tiles(pixels, TILE_SIDE, PATCH_RADIUS).join(
        centres.select(*tile_key).distinct(), tile_key, "semi"
    )

    def extract_tile_patches(
        tile: pd.DataFrame, tile_samples: pd.DataFrame
    ) -> pd.DataFrame:
        patches, _ = _extract_patches(tile, tile_samples)
        return pd.DataFrame(
            {
                "code": tile_samples["code"],
                "patch": [patch.tobytes() for patch in patches],
            }
        )

    return (
        tiles.groupBy(*tile_key)
        .cogroup(centres.groupBy(*tile_key))
        .applyInPandas(extract_tile_patches, "code int, patch binary")
    )


@dataclass(frozen=True)
class PatchNetwork:
    weights: Weights

    @classmethod
    def fit(
        cls,
        patches: DataFrame,
        n_patches: int,
        settings: NetworkSettings = NetworkSettings(),
    ) -> PatchNetwork:
        conv1_filters, conv2_filters = settings.filters
        shapes = [
            (9 * len(BANDS) + 1, conv1_filters),
            (9 * conv1_filters + 1, conv2_filters),
            (conv2_filters + 1, len(CLASSES)),
        ]
        rng = np.random.default_rng(settings.seed)
        network = cls(
            [
                rng.normal(0, math.sqrt(1 / shape[0]), shape).astype(np.float32)
                for shape in shapes
            ]
        )

        n_shards = max(MIN_SHARDS, math.ceil(n_patches / PATCHES_PER_SHARD))
        sharded_df = patches.withColumn("shard", pmod(F.hash("patch"), lit(n_shards)))
        with cached(sharded_df.repartitionById(n_shards, "shard")) as shards:
            for epoch in range(settings.epochs):
                network = network._after_epoch(shards, settings, epoch)
        return network

    def _after_epoch(
        self, shards: DataFrame, settings: NetworkSettings, epoch: int
    ) -> PatchNetwork:
        weights = self.weights
        shard_weights = shards.groupBy("shard").applyInPandas(
            lambda shard: _train_shard_epoch(shard, weights, settings, epoch),
            "position int, weight float, n_patches bigint",
        )
        avg_weights = shard_weights.groupBy("position").agg(
            expr("sum(double(weight) * n_patches) / sum(n_patches)")
        )
        flat_weights = np.array(
            [weight for _, weight in sorted(avg_weights.collect())], dtype=np.float32
        )
        layers = np.split(
            flat_weights, np.cumsum([layer.size for layer in weights])[:-1]
        )
        return PatchNetwork(
            [values.reshape(layer.shape) for values, layer in zip(layers, weights)]
        )

    def classify(self, pixels: DataFrame, image: Sequence[str]) -> DataFrame:
        """Predict ``class_code`` and ``confidence`` per standardised pixel. Both are null if its patch has no data."""
        weights = self.weights
        tile_side = TILE_SIDE
        key_cols = [*image, "cx", "cy"]

        def classify_tile(tile: pd.DataFrame) -> pd.DataFrame:
            core_pixels = tile.loc[
                (tile["cx"] // tile_side == tile["tile_x"])
                & (tile["cy"] // tile_side == tile["tile_y"]),
                key_cols,
            ]
            patches, has_values = _extract_patches(tile, core_pixels)
            _, probs = forward(weights, patches)
            return core_pixels.assign(
                has_values=has_values,
                code=probs.argmax(axis=1),
                share=probs.max(axis=1),
            )

        prediction_schema = StructType.fromDDL(
            "has_values boolean, code int, share double"
        )
        schema = StructType([*pixels.select(*key_cols).schema, *prediction_schema])
        tiles = group_by_tile(pixels, image, tile_side, PATCH_RADIUS)
        return tiles.applyInPandas(classify_tile, schema).selectExpr(
            *key_cols,
            "if(has_values, code, NULL) AS class_code",
            "if(has_values, share, NULL) AS confidence",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(index, layer.tolist()) for index, layer in enumerate(self.weights)]
        return create_local_df(spark, rows, "layer int, weights array<array<float>>")

    @classmethod
    def from_table(cls, df: DataFrame) -> PatchNetwork:
        return cls(
            [np.array(row.weights, dtype=np.float32) for row in sorted(df.collect())]
        )
