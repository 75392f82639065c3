"""Cross-validated grid search over random forest hyperparameters.

Trees are built greedily from the root, so a maximum depth or minimum split size is equivalent to pruning, and a
smaller forest is a subset of a larger one. Only one forest is therefore fitted per fold and leaf size, and every
other candidate is scored by pruning that forest to the candidate's limits. The default grid of 24 candidates
takes 2 fits per fold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, lit

from coverloom.learning.classifier import Classifier, TrainingSet, score_in_batches
from coverloom.learning.forest import ForestSettings, fit_forests
from coverloom.learning.trees import collect_trees, winning_classes
from coverloom.operators.metrics import accuracy, cross_tabulate
from coverloom.runtime import checkpoint, run_in_parallel, create_local_df, union_all

# Hyperparameters that can be tightened after training, followed by the full set that defines a candidate.
LIMIT_PARAMS = ("n_trees", "max_depth", "min_split")
CANDIDATE_PARAMS = (*LIMIT_PARAMS, "min_leaf")


@dataclass(frozen=True)
class SearchGrid:
    """The values to try for each hyperparameter; every combination is a candidate."""

    n_trees: tuple[int, ...] = (100, 200)
    max_depth: tuple[int, ...] = (0, 10, 20)
    min_split: tuple[int, ...] = (2, 5)
    min_leaf: tuple[int, ...] = (1, 2)


def candidate_predictions(
    forest: Classifier, samples: DataFrame, grid: SearchGrid
) -> DataFrame:
    """Return one row per sample and ``LIMIT_PARAMS`` combination in the grid, with the ``predicted`` class code."""
    trees = collect_trees(forest.nodes)
    limits = list(product(grid.n_trees, grid.max_depth, grid.min_split))

    def predict(values: np.ndarray) -> np.ndarray:
        forests = (
            [tree.cut(depth, min_split) for tree in trees[:n_trees]]
            for n_trees, depth, min_split in limits
        )
        return np.column_stack(
            [winning_classes(pruned_trees, values) for pruned_trees in forests]
        )

    param_columns = [
        lit(list(values)).alias(name)
        for name, values in zip(LIMIT_PARAMS, zip(*limits))
    ]
    predicted = score_in_batches(predict, forest.features, "array<int>").alias(
        "predicted"
    )
    scored = samples.select("*", *param_columns, predicted)
    return scored.select(
        *samples.columns, inline(arrays_zip(*LIMIT_PARAMS, "predicted"))
    )


def fold_scores(
    training: TrainingSet,
    n_folds: int,
    grid: SearchGrid = SearchGrid(),
    base_settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the balanced accuracy (``score``) of every candidate on every fold. Samples must have a ``fold_no``."""
    spark = training.samples.sparkSession
    max_depth = 0 if 0 in grid.max_depth else max(grid.max_depth)
    fit_settings = replace(
        base_settings, n_trees=max(grid.n_trees), max_depth=max_depth, min_split=2
    )
    n_train_rows = training.n_rows * (n_folds - 1) // n_folds
    fits = {
        (fold_no, min_leaf): (
            training.without_fold(fold_no, n_train_rows),
            replace(fit_settings, min_leaf=min_leaf),
        )
        for fold_no, min_leaf in product(range(n_folds), grid.min_leaf)
    }
    group_keys = [*CANDIDATE_PARAMS, "fold_no"]

    def evaluate(forest: Classifier, fold_no: int, min_leaf: int) -> DataFrame:
        held_out = training.samples.filter(col("fold_no") == fold_no)
        held_out = held_out.withColumns(
            {"actual": training.codes(), "min_leaf": lit(min_leaf)}
        )
        predictions = candidate_predictions(forest, held_out, grid)
        return checkpoint(
            cross_tabulate(predictions, group_keys, classes=training.classes)
        )

    forests = fit_forests(list(fits.values()))
    confusion = union_all(
        run_in_parallel(
            spark,
            [partial(evaluate, forest, *key) for forest, key in zip(forests, fits)],
        )
    )
    return accuracy(confusion, group_keys).selectExpr(
        *group_keys, "round(balanced_accuracy, 12) AS score"
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Rank candidates by descending mean score, breaking ties by ascending hyperparameter values.

    Expects one input row per candidate and fold.
    """
    candidate_scores = (
        scores.groupBy(*CANDIDATE_PARAMS).agg(collect_list("score")).collect()
    )
    summaries = [
        (*candidate, fmean(values), pstdev(values))
        for *candidate, values in candidate_scores
    ]
    summaries.sort(key=lambda summary: (-summary[-2], summary[:-2]))
    param_schema = "".join(f"{name} int, " for name in CANDIDATE_PARAMS)
    return create_local_df(
        scores.sparkSession,
        [(*summary, rank) for rank, summary in enumerate(summaries, start=1)],
        f"{param_schema}mean_score double, std_score double, score_rank int",
    )
