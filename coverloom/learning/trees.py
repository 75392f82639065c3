"""Decision tree ensembles stored as a node table, with vectorised scoring on batches of pixels.

MLlib scores one row at a time by following pointers through every tree, which is the
main cost of classifying an archive. Traversing each tree with a whole batch is several times faster.

The table has one row per ``tree`` and ``node``, both zero-based. A sample goes to the ``left`` child if its
``feature`` is at most ``threshold``, and to ``right`` otherwise; in a leaf, both point to the node itself.
``n_samples`` is the node's training sample count, ``gain`` is the impurity decrease from its split, and ``votes``
is its contribution to each class score when a sample ends there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from coverloom.errors import SchemaMismatchError
from coverloom.runtime import new_scratch_dir

# Number of traversal steps to take before filtering out rows that have reached a leaf.
STEPS_PER_SWEEP = 6
# Early-exit tolerance: the lead must exceed the remaining votes by this much, so rounding cannot change a prediction.
LEAD_MARGIN = 1e-9

# Fields read from a saved MLlib model. The on-disk schema is not part of MLlib's public API.
_SAVED_FIELDS = {
    "treeID": "int",
    "id": "int",
    "prediction": "double",
    "impurityStats": "array<double>",
    "rawCount": "bigint",
    "gain": "double",
    "leftChild": "int",
    "rightChild": "int",
    "featureIndex": "int",
    "leftCategoriesOrThreshold": "array<double>",
}


def _select_saved_fields(df: DataFrame) -> DataFrame:
    """Flatten a saved model's struct columns and validate that the schema contains all of ``_SAVED_FIELDS``."""
    while any(dtype.startswith("struct") for _, dtype in df.dtypes):
        df = df.select(
            *[
                f"{name}.*" if dtype.startswith("struct") else name
                for name, dtype in df.dtypes
            ]
        )
    if missing := sorted(_SAVED_FIELDS.items() - set(df.dtypes)):
        raise SchemaMismatchError(
            f"Spark {df.sparkSession.version} saves trees without the fields {missing}"
        )
    return df


def saved_nodes(
    spark: SparkSession, model: RandomForestClassificationModel | GBTClassificationModel
) -> DataFrame:
    """Return an MLlib model's node table, with ``prediction`` and ``statistics`` instead of ``votes``."""
    model_dir = new_scratch_dir(spark, "trees")
    model.save(model_dir)
    return _select_saved_fields(spark.read.parquet(f"{model_dir}/data")).selectExpr(
        "treeID AS tree",
        "id AS node",
        "if(leftChild < 0, 0, featureIndex) AS feature",
        "if(leftChild < 0, 0D, leftCategoriesOrThreshold[0]) AS threshold",
        "if(leftChild < 0, id, leftChild) AS left",
        "if(leftChild < 0, id, rightChild) AS right",
        "rawCount AS n_samples",
        "if(leftChild < 0, 0D, gain * rawCount) AS gain",
        "prediction",
        "impurityStats AS statistics",
    )


def prune_small_splits(nodes: DataFrame, min_split: int) -> DataFrame:
    """Convert nodes with fewer than ``min_split`` samples to leaves. MLlib has no equivalent parameter."""
    as_leaf = {"left": F.col("node"), "right": F.col("node"), "gain": lit(0.0)}
    is_small = F.col("n_samples") < min_split
    return nodes.withColumns(
        {
            name: when(is_small, value).otherwise(F.col(name))
            for name, value in as_leaf.items()
        }
    )


def _find_leaves(
    values: np.ndarray, children: np.ndarray, get_split: Callable[[np.ndarray], tuple]
) -> np.ndarray:
    """Return the leaf ID for each row of feature ``values``. ``get_split`` maps nodes to features and thresholds."""
    leaf = np.zeros(len(values), dtype=np.intp)
    active_rows = np.arange(len(values))
    flat_values = values.ravel()
    flat_children = children.ravel()
    while active_rows.size:
        node = leaf[active_rows]
        row_start = active_rows * values.shape[1]
        for _ in range(STEPS_PER_SWEEP):
            feature, threshold = get_split(node)
            goes_right = flat_values.take(row_start + feature) > threshold
            node = flat_children.take(2 * node + goes_right).astype(np.intp, copy=False)
        leaf[active_rows] = node
        active_rows = active_rows[flat_children.take(2 * node) != node]
    return leaf


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays indexed by node ID. ``children`` has a left and a right column."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    n_samples: np.ndarray
    votes: np.ndarray

    def cut(self, max_depth: int, min_split: int) -> Tree:
        """Return the tree pruned as if it had been trained with these limits. A ``max_depth`` of 0 means unlimited."""
        is_leaf = self.n_samples < min_split
        if max_depth:
            level = [0]
            for _ in range(max_depth):
                level = np.unique(self.children[level])
            is_leaf[level] = True
        return replace(
            self,
            children=np.where(
                is_leaf[:, None], np.arange(len(is_leaf))[:, None], self.children
            ),
        )

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf votes for each row of feature ``values``."""
        leaf = _find_leaves(
            values,
            self.children,
            lambda node: (self.feature.take(node), self.threshold.take(node)),
        )
        return self.votes.take(leaf, axis=0)


@dataclass(frozen=True)
class PackedTree:
    """An inference-only tree that uses a sixth of the memory.

    A tree has few distinct split conditions and vote vectors, so both are dictionary-encoded. ``test`` holds each
    node's split index and ``ballot`` its vote index.
    """

    children: np.ndarray
    test: np.ndarray
    ballot: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    votes: np.ndarray

    def _tests(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_ids = self.test.take(node).astype(np.intp)
        return self.feature.take(split_ids), self.threshold.take(split_ids)

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf votes for each row of feature ``values``."""
        return self.votes.take(
            self.ballot.take(_find_leaves(values, self.children, self._tests)), axis=0
        )


def _pack_tree(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("node")
    is_leaf = nodes["left"].to_numpy() == nodes["node"].to_numpy()
    vote_ids = np.zeros(len(nodes), np.int32)
    all_votes = (
        nodes["votes"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    votes, leaf_vote_ids = np.unique(all_votes[is_leaf], axis=0, return_inverse=True)
    vote_ids[is_leaf] = leaf_vote_ids.ravel()
    thresholds, rank = np.unique(nodes["threshold"].to_numpy(), return_inverse=True)
    splits, split_ids = np.unique(
        nodes["feature"].to_numpy().astype(np.intp) * len(thresholds) + rank,
        return_inverse=True,
    )
    arrays = {
        "children": np.column_stack([nodes["left"], nodes["right"]]).astype(np.int32),
        "test": split_ids.astype(np.int32),
        "ballot": vote_ids,
        "feature": (splits // len(thresholds)).astype(np.int32),
        "threshold": thresholds[splits % len(thresholds)],
        "votes": votes,
    }
    return pa.table(
        {"tree": [nodes["tree"][0].as_py()]}
        | {name: [array.ravel()] for name, array in arrays.items()}
    )


def collect_packed_trees(nodes: DataFrame) -> list[PackedTree]:
    """Pack each tree in a node table on the executors, then collect the trees to the driver."""
    int_fields = (
        "children array<int>, test array<int>, ballot array<int>, feature array<int>"
    )
    by_tree = nodes.drop("gain", "n_samples").groupBy("tree")
    table = by_tree.applyInArrow(
        _pack_tree,
        f"tree long, {int_fields}, threshold array<double>, votes array<double>",
    ).toArrow()
    trees = []
    for row in np.argsort(table["tree"].to_numpy()):
        children, split_ids, vote_ids, feature, threshold, votes = (
            np.array(col[row].values) for col in table.columns[1:]
        )
        downcast = [
            array.astype(np.min_scalar_type(array.max()))
            for array in (children, split_ids, vote_ids)
        ]
        trees.append(
            PackedTree(
                *downcast,
                feature.astype(np.intp),
                threshold,
                votes.reshape(vote_ids.max() + 1, -1),
            )
        )
    return trees


def collect_trees(nodes: DataFrame) -> list[Tree]:
    """Collect a node table as ``Tree`` objects, which use a fraction of the memory of MLlib's representation."""
    table = (
        nodes.drop("gain")
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    arrays = (
        table["feature"].to_numpy().astype(np.intp),
        table["threshold"].to_numpy(),
        np.column_stack([table["left"], table["right"]]).astype(np.intp),
        table["n_samples"].to_numpy(),
        table["votes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1),
    )
    roots = np.flatnonzero(table["node"].to_numpy() == 0)
    return [
        Tree(*fields)
        for fields in zip(*[np.split(array, roots[1:]) for array in arrays])
    ]


def batch_trees(nodes: DataFrame, max_nodes: int) -> list[range]:
    """Split tree IDs into batches of at most ``max_nodes`` nodes, or one tree per batch if any tree is larger."""
    n_trees, max_tree_size = nodes.selectExpr("max(tree) + 1", "max(node) + 1").first()
    batch_size = max(1, max_nodes // max_tree_size)
    return [
        range(start, min(start + batch_size, n_trees))
        for start in range(0, n_trees, batch_size)
    ]


def summed_votes(trees: Sequence[Tree | PackedTree], values: np.ndarray) -> np.ndarray:
    """Sum the votes of all trees for each row and class."""
    return sum(tree.vote(values) for tree in trees)


def winning_classes(
    trees: Sequence[Tree | PackedTree], values: np.ndarray
) -> np.ndarray:
    """Predict the class with the most votes for each row, breaking ties by the lowest class code.

    A row exits early once the remaining trees cannot change its prediction, usually about halfway through.
    """
    vote_ranges = np.array([np.ptp(tree.votes) for tree in trees])
    predictions = np.zeros(len(values), dtype=np.int32)
    active_rows = np.arange(len(values))
    scores = np.zeros((len(values), trees[0].votes.shape[1]))
    for tree, votes_cast, votes_remaining in zip(
        trees, vote_ranges.cumsum(), vote_ranges.sum() - vote_ranges.cumsum()
    ):
        scores += tree.vote(values)
        if votes_cast > votes_remaining:
            predictions[active_rows] = scores.argmax(axis=1)
            second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
            is_undecided = top_score - second_score <= votes_remaining + LEAD_MARGIN
            active_rows = active_rows[is_undecided]
            values = values[is_undecided]
            scores = scores[is_undecided]
    return predictions
