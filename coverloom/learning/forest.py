"""Random forest training: MLlib for small training sets, ``coverloom.learning.growing`` for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from coverloom.functions.values import total
from coverloom.learning.classifier import Classifier, TrainingSet
from coverloom.learning.growing import grow_forest_nodes
from coverloom.learning.trees import saved_nodes, prune_small_splits
from coverloom.operators.sampling import SEED
from coverloom.runtime import run_in_parallel, create_local_df, union_all

# Maximum tree depth supported by MLlib, used when the depth is unlimited.
DEPTH_LIMIT = 30
# Largest training set fitted with MLlib, whose cost is quadratic in the sample count.
MLLIB_SAMPLES = 50_000
# Default number of sub-forests (groves) to train in parallel.
N_GROVES = 6
# MLlib keeps the trees it is training in one process, and a tree has fewer than two nodes per sample. To bound memory,
# cap the total sample count across concurrently trained trees. At least one tree is always trained.
SAMPLES_IN_GROWING_TREES = 2**25
# Spacing between sub-forest seeds. It avoids collisions, since MLlib adds the partition index to the seed.
GROVE_SEED_STEP = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A ``max_depth`` of 0 means unlimited. ``min_split`` is the minimum sample count to split a node, and ``min_leaf``
    is the minimum per leaf.
    """

    n_trees: int = 100
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    n_bins: int = 32
    seed: int = SEED


def _max_concurrent_trees(training: TrainingSet) -> int:
    return max(1, SAMPLES_IN_GROWING_TREES // max(training.n_rows, 1))


def _fit_mllib_nodes(
    training: TrainingSet, settings: ForestSettings, n_groves: int
) -> DataFrame:
    """Fit a forest with MLlib and return its node table.

    MLlib runs one task per input partition, and its shuffle size scales with partitions times tree nodes.
    Partitions are therefore kept large, and extra parallelism comes from training the independent trees as
    concurrent sub-forests. Each sub-forest is saved and released as soon as it is fitted.
    """
    spark = training.samples.sparkSession
    vectors = training.vectors()
    max_concurrent_trees = _max_concurrent_trees(training)
    n_groves = min(
        max(n_groves, math.ceil(settings.n_trees / max_concurrent_trees)),
        settings.n_trees,
    )
    parallelism = max_concurrent_trees // math.ceil(settings.n_trees / n_groves)

    def fit_subforest(index: int) -> DataFrame:
        estimator = RandomForestClassifier(
            numTrees=len(range(index, settings.n_trees, n_groves)),
            maxDepth=settings.max_depth or DEPTH_LIMIT,
            minInstancesPerNode=settings.min_leaf,
            maxBins=settings.n_bins,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=settings.seed + index * GROVE_SEED_STEP,
        )
        return saved_nodes(spark, estimator.fit(vectors)).withColumn(
            "tree", col("tree") * n_groves + index
        )

    return union_all(
        run_in_parallel(
            spark,
            [partial(fit_subforest, index) for index in range(n_groves)],
            parallelism,
        )
    )


def fit_forest(
    training: TrainingSet,
    settings: ForestSettings = ForestSettings(),
    n_groves: int = N_GROVES,
) -> Classifier:
    """Train a forest using Gini impurity and sqrt(n_features) features per split. ``n_groves`` is for MLlib only."""
    if training.n_rows <= MLLIB_SAMPLES:
        raw_nodes = _fit_mllib_nodes(training, settings, n_groves)
    else:
        depth = settings.max_depth or DEPTH_LIMIT
        raw_nodes = grow_forest_nodes(
            training,
            settings.n_trees,
            depth,
            settings.min_leaf,
            settings.n_bins,
            settings.seed,
        )
    counts = [col("statistics")[label] for label in range(len(training.classes))]
    probabilities = array(
        *[count / greatest(total(counts), lit(1.0)) for count in counts]
    )
    nodes = prune_small_splits(raw_nodes, settings.min_split).withColumn(
        "votes", probabilities
    )
    return Classifier(
        nodes.drop("prediction", "statistics"),
        training.features,
        training.classes,
        asdict(settings),
    )


def fit_forests(
    fit_specs: Sequence[tuple[TrainingSet, ForestSettings]],
) -> list[Classifier]:
    """Train forests concurrently for cross-validation. Each needs fewer sub-forests to keep the cores busy."""
    spark = fit_specs[0][0].samples.sparkSession
    n_groves = max(2, N_GROVES // len(fit_specs))
    parallelism = max(
        1,
        min(
            _max_concurrent_trees(training) // settings.n_trees
            for training, settings in fit_specs
        ),
    )
    return run_in_parallel(
        spark, [partial(fit_forest, *spec, n_groves) for spec in fit_specs], parallelism
    )


def feature_importances(forest: Classifier) -> DataFrame:
    """Return each feature's normalised mean decrease in Gini impurity, most important first."""
    gains = (
        forest.nodes.filter("gain > 0")
        .groupBy("tree", "feature")
        .agg(F.sum("gain").alias("gain"))
    )
    # Cast to decimal so that the sum does not depend on aggregation order.
    gain_fraction = (col("gain") / F.sum("gain").over(Window.partitionBy("tree"))).cast(
        "decimal(11, 10)"
    )
    totals = dict(
        gains.withColumn("share", gain_fraction)
        .groupBy("feature")
        .sum("share")
        .collect()
    )
    importances = [
        float(totals.get(index, 0) / (sum(totals.values()) or 1))
        for index in range(len(forest.features))
    ]
    order = sorted(range(len(importances)), key=lambda index: -importances[index])
    return create_local_df(
        forest.nodes.sparkSession,
        [
            (forest.features[index], index + 1, importances[index], rank)
            for rank, index in enumerate(order, start=1)
        ],
        "feature string, feature_no int, importance double, importance_rank int",
    )
