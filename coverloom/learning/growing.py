"""Distributed random forest training for large datasets, based on Panda et al. 2009, "PLANET".

MLlib shuffles one histogram per partition and node, and scans all samples for every few thousand nodes. The node count
of a deep tree grows with the sample count, so that cost is quadratic. Here, merged histograms are used only for the top
levels of a tree (its *crown*): the few nodes with more than ``SUBTREE_SAMPLES`` samples, split in one pass per level.
The samples of each node below those levels are then shuffled to a single task, which builds that subtree.

The algorithm follows MLlib: quantile bins, a Poisson bootstrap of all samples per tree, and the best Gini split among
sqrt(n_features) random features at each node. Sampling depends on the seed and the data, not on partitioning or the
cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from coverloom.learning.classifier import TrainingSet
from coverloom.runtime import (
    checkpoint,
    create_local_df,
    repartition_fixed,
    union_all,
    materialize_table,
)

# Maximum sample count, including bootstrap duplicates, of a subtree built in a single task.
SUBTREE_SAMPLES = 2**19
SUBTREES_PER_TASK = 4
# Maximum total sample count across trees whose subtrees share a shuffle. Each shuffle covers at least one tree.
SAMPLES_PER_SHUFFLE = 2**27
# Minimum number of sample blocks. Each block is read by a separate task.
MIN_BLOCKS = 24
# Approximate number of samples used to compute the quantile bin edges.
BORDER_SAMPLES = 20_000
# A per-sample impurity decrease below this is treated as rounding error.
MIN_GAIN = 1e-13

# Inverse CDF lookup table for Poisson(1) bootstrap weights. A lookup is much faster than sampling the distribution.
_COPIES = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_BOOTSTRAP_DRAW, _FEATURE_DRAW = range(2)
_NODES = "tree int, node int, feature int, threshold double, left int, gain double, statistics array<double>"


@dataclass
class _Node:
    """A node in a tree's top levels, or a subtree root. Bins <= ``cut`` go to ``left``, the rest to ``left + 1``."""

    depth: int
    counts: list[float] | None = None
    feature: int = 0
    cut: int = 0
    left: int = 0
    gain: float = 0.0


@dataclass(frozen=True)
class _TreeGrower:
    """Executor-side training steps. Samples are a matrix with a row of bin indices per feature and a row of labels."""

    borders: np.ndarray
    n_classes: int
    max_depth: int
    min_leaf: int
    seed: int
    crowns: list[list[_Node]]

    @property
    def n_bins(self) -> int:
        return self.borders.shape[1] + 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.n_bins, self.n_classes) - 1)

    def pack(self, samples: np.ndarray) -> dict:
        return {
            "size": samples.shape[1],
            "samples": pa.compress(samples.astype(self.dtype).tobytes(), "zstd", True),
        }

    def unpack(self, row: dict, height: int) -> np.ndarray:
        buffer = pa.decompress(
            row["samples"], height * row["size"] * self.dtype.itemsize, "zstd"
        )
        return np.frombuffer(buffer, self.dtype).reshape(height, row["size"])

    def random(self, stream_id: int, tree: int, place: int) -> np.random.Generator:
        return np.random.default_rng([stream_id, tree, place, self.seed % 2**64])

    def draw_features(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        """Sample candidate split features, returning one column per node."""
        n_features = len(self.borders)
        return rng.random((n_features, n_nodes)).argsort(axis=0)[
            : math.ceil(math.sqrt(n_features))
        ]

    def best_splits(
        self, features: np.ndarray, histograms: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, split bin, left class counts and gain (0 if no split reduces impurity).

        Expects one histogram, indexed by bin, class and node, for each row of ``features``.
        """
        nodes = np.arange(features.shape[1])
        candidates = []
        for feature, histogram in zip(features, histograms):
            cumulative = histogram.reshape(self.n_bins, self.n_classes, -1).cumsum(
                axis=0
            )
            left, totals = cumulative[:-1], cumulative[-1]
            child_stats = [
                (np.einsum("bcn,bcn->bn", side, side), side.sum(axis=1))
                for side in (left, totals - left)
            ]
            purity = sum(
                sum_squares / np.maximum(size, 1) for sum_squares, size in child_stats
            )
            purity[np.minimum(*[size for _, size in child_stats]) < self.min_leaf] = 0
            cut = purity.argmax(axis=0)
            n_samples = np.maximum(totals.sum(axis=0), 1)
            gain = purity[cut, nodes] - (totals * totals).sum(axis=0) / n_samples
            candidates.append(
                (
                    feature,
                    cut,
                    left[cut, :, nodes],
                    np.where(gain > MIN_GAIN * n_samples, gain, 0),
                )
            )
        fields = [np.stack(field) for field in zip(*candidates)]
        best = fields[-1].argmax(axis=0)
        return tuple(field[best, nodes] for field in fields)

    def binned(self, rows: pa.Table) -> pa.Table:
        """Bin, deterministically sort and pack one block. ``rows`` holds the features, ``code`` and ``block``."""
        bins = [
            np.searchsorted(edges, values.to_numpy())
            for edges, values in zip(self.borders, rows.columns)
        ]
        samples = np.array([*bins, rows["code"].to_numpy()], self.dtype)
        return pa.Table.from_pylist(
            [
                {
                    "block": rows["block"][0].as_py(),
                    **self.pack(samples[:, np.lexsort(samples)]),
                }
            ]
        )

    def arrivals(
        self, frontier: dict[int, list[int]], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Route each block's bootstrapped samples to the ``frontier`` nodes of each tree.

        Yields the tree ID, node ID, sample matrix, and the indices and weights of the samples that reach the node.
        """
        for block in (row for batch in batches for row in batch.to_pylist()):
            samples = self.unpack(block, len(self.borders) + 1)
            for tree, target_ids in frontier.items():
                top_nodes = self.crowns[tree]
                path_ids = set(target_ids)
                for node_id, node in reversed(list(enumerate(top_nodes))):
                    if node.left and not path_ids.isdisjoint(
                        (node.left, node.left + 1)
                    ):
                        path_ids.add(node_id)
                rng = self.random(_BOOTSTRAP_DRAW, tree, block["block"])
                weights = _COPIES.take(
                    rng.integers(len(_COPIES), size=block["size"], dtype=np.uint16)
                )
                indices_by_node = {0: np.flatnonzero(weights > 0)}
                for node_id in sorted(path_ids):
                    node = top_nodes[node_id]
                    indices = indices_by_node.pop(node_id)
                    if node.left:
                        goes_right = samples[node.feature].take(indices) > node.cut
                        indices_by_node[node.left] = indices.compress(~goes_right)
                        indices_by_node[node.left + 1] = indices.compress(goes_right)
                    else:
                        yield tree, node_id, samples, indices, weights.take(indices)

    def histograms(
        self, frontier: dict[int, list[int]], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, n_slots = [], self.n_bins * self.n_classes
        for tree, node, samples, indices, bootstrap_counts in self.arrivals(
            frontier, batches
        ):
            labels, weights = samples[-1].take(indices), bootstrap_counts.astype(float)
            features = self.draw_features(
                self.random(_FEATURE_DRAW, tree, node), 1
            ).ravel()
            slots = (
                samples[feature].take(indices).astype(np.intp) * self.n_classes + labels
                for feature in features
            )
            counts = np.array(
                [np.bincount(slot, weights, n_slots) for slot in slots], float
            )
            rows.append({"tree": tree, "node": node, "counts": counts.tobytes()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def crown_split(self, group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        merged = sum(map(np.frombuffer, group["counts"].to_pylist())).reshape(
            -1, self.n_bins, self.n_classes
        )
        split = self.best_splits(
            self.draw_features(self.random(_FEATURE_DRAW, tree, node), 1), merged
        )
        split_columns = {
            name: field.tolist()
            for name, field in zip(("feature", "cut", "left", "gain"), split)
        }
        return pa.table(
            {
                "tree": [tree],
                "node": [node],
                **split_columns,
                "counts": [merged[0].sum(axis=0)],
            }
        )

    def members(
        self, frontier: dict[int, list[int]], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree, node, samples, indices, weights in self.arrivals(frontier, batches):
            weighted_samples = np.vstack([samples.take(indices, axis=1), weights])
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree, "node": node, **self.pack(weighted_samples)}]
            )

    def subtree(self, group: pa.Table) -> pa.Table:
        """Build the subtree under one ``root`` breadth-first. Node IDs are local to the subtree and start at 0."""
        tree = group["tree"][0].as_py()
        root = group["node"][0].as_py()
        samples = np.hstack(
            [self.unpack(row, len(self.borders) + 2) for row in group.to_pylist()]
        )
        bins, offsets = samples.T.ravel(), np.arange(samples.shape[1]) * len(samples)
        labels, weights, node = (
            samples[-2].astype(np.intp),
            samples[-1].astype(float),
            np.zeros(len(offsets), np.intp),
        )
        counts = np.bincount(labels, weights, self.n_classes)[None]
        rng = self.random(_FEATURE_DRAW, tree, root)
        levels, n_nodes = [], 0
        for depth in range(self.crowns[tree][root].depth, self.max_depth + 1):
            (feature, cut, left), gain = np.zeros((3, len(counts)), np.intp), np.zeros(
                len(counts)
            )
            levels.append((feature, cut, left, gain, counts))
            n_nodes += len(counts)
            impure = np.flatnonzero(np.count_nonzero(counts, axis=1) > 1)
            if depth == self.max_depth or not impure.size:
                break

            # Samples in unsplit nodes have a negative node index and are filtered out with those in pure nodes.
            impure_index = np.full(len(counts) + 2, -1)
            impure_index[impure] = np.arange(len(impure))
            node = impure_index.take(node)
            active = np.flatnonzero(node >= 0)
            node, offsets, labels, weights = (
                values.take(active) for values in (node, offsets, labels, weights)
            )

            candidates, stride = self.draw_features(rng, len(impure)), np.intp(
                self.n_classes * len(impure)
            )
            within_bin = labels * len(impure) + node
            slots = (
                bins.take(ids.take(node) + offsets).astype(np.intp) * stride
                + within_bin
                for ids in candidates
            )
            histograms = (
                np.bincount(slot, weights, self.n_bins * stride) for slot in slots
            )
            best_feature, best_cut, left_counts, gain[impure] = self.best_splits(
                candidates, histograms
            )

            has_gain = gain[impure] > 0
            split = impure[has_gain]
            first_child = np.where(has_gain, 2 * has_gain.cumsum() - 2, -2)
            feature[split], cut[split], left[split] = (
                best_feature[has_gain],
                best_cut[has_gain],
                n_nodes + first_child[has_gain],
            )
            node = first_child.take(node) + (
                bins.take(best_feature.take(node) + offsets) > best_cut.take(node)
            )
            counts = np.hstack(
                [left_counts[has_gain], counts[split] - left_counts[has_gain]]
            ).reshape(-1, self.n_classes)

        feature, cut, left, gain, counts = map(np.concatenate, zip(*levels))
        list_offsets = np.arange(n_nodes + 1, dtype=np.int32) * self.n_classes
        return pa.table(
            {
                "tree": np.full(n_nodes, tree, np.int32),
                "node": np.arange(n_nodes, dtype=np.int32),
                "feature": feature.astype(np.int32),
                "threshold": self.borders[feature, cut],
                "left": left.astype(np.int32),
                "gain": gain,
                "statistics": pa.ListArray.from_arrays(
                    list_offsets, counts.ravel().astype(float)
                ),
                "root": np.full(n_nodes, root, np.int32),
            }
        )


def _compute_bin_edges(training: TrainingSet, n_bins: int, seed: int) -> np.ndarray:
    """Return each feature's upper bin edges, excluding the last bin. Edges are midpoints between observed values."""
    step = max(1, training.n_rows // max(BORDER_SAMPLES, n_bins**2))
    sampled = training.samples.filter(
        pmod(xxhash64(lit(f"bins {seed}"), *training.key), lit(step)) == 0
    )
    bin_edges = np.full((len(training.features), n_bins - 1), np.inf)
    columns = (
        sampled.select(*[col(name).cast("double") for name in training.features])
        .toArrow()
        .columns
    )
    for feature_edges, column in zip(bin_edges, columns):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > n_bins:
            quantiles = np.searchsorted(
                counts.cumsum(), counts.sum() * np.arange(1, n_bins) / n_bins
            )
            split_indices = np.unique(np.minimum(quantiles, split_indices[-1]))
        feature_edges[: len(split_indices)] = (
            values[split_indices] + values[split_indices + 1]
        ) / 2
    return bin_edges


def _build_binned_blocks(training: TrainingSet, grower: _TreeGrower) -> DataFrame:
    """Bin the samples and pack them into blocks, one per partition.

    Bootstrap weights are drawn per block, so block assignment depends only on the sample key.
    """
    n_blocks = max(MIN_BLOCKS, training.n_partitions)
    rows = training.samples.select(
        *[
            col(name).cast("double").alias(f"feature_{index}")
            for index, name in enumerate(training.features)
        ],
        training.codes().alias("code"),
        pmod(xxhash64(*training.key), lit(n_blocks)).alias("block"),
    )
    blocks = repartition_fixed(rows, "block").groupBy("block")
    packed = blocks.applyInArrow(
        lambda block: grower.binned(block), "block long, size long, samples binary"
    )
    return checkpoint(
        checkpoint(packed).repartitionById(n_blocks, col("block").cast("int"))
    )


def _grow_top_levels(
    blocks: DataFrame, grower: _TreeGrower, n_rows: int
) -> dict[int, list[int]]:
    """Split all nodes that are too large for one task, and return the subtree root IDs for each tree."""
    frontier = {tree: [0] for tree in range(len(grower.crowns))}
    if n_rows <= SUBTREE_SAMPLES:
        return frontier
    roots: dict[int, list[int]] = {}
    schema = "tree long, node long, feature long, cut long, left array<double>, gain double, counts array<double>"
    while frontier:
        histograms = blocks.mapInArrow(
            partial(grower.histograms, frontier), "tree long, node long, counts binary"
        )
        splits = histograms.groupBy("tree", "node").applyInArrow(
            lambda group: grower.crown_split(group), schema
        )
        frontier = {}
        for tree, node_id, feature, cut, left, gain, counts in sorted(splits.collect()):
            top_nodes = grower.crowns[tree]
            depth = top_nodes[node_id].depth
            if not gain:
                top_nodes[node_id] = _Node(depth, counts)
                continue
            top_nodes[node_id] = _Node(
                depth, counts, feature, cut, len(top_nodes), gain
            )
            for child_counts in (left, np.subtract(counts, left).tolist()):
                if depth + 1 < grower.max_depth and np.count_nonzero(child_counts) > 1:
                    (
                        frontier if sum(child_counts) > SUBTREE_SAMPLES else roots
                    ).setdefault(tree, []).append(len(top_nodes))
                top_nodes.append(_Node(depth + 1, child_counts))
    return roots


def _grow_subtrees(
    blocks: DataFrame, grower: _TreeGrower, roots: dict[int, list[int]], n_rows: int
) -> DataFrame:
    n_full_tasks = len(roots) * n_rows // (SUBTREES_PER_TASK * SUBTREE_SAMPLES)
    n_tasks = max(
        n_full_tasks,
        SUBTREES_PER_TASK * blocks.sparkSession.sparkContext.defaultParallelism,
    )
    root_samples = blocks.mapInArrow(
        partial(grower.members, roots),
        "tree long, node long, size long, samples binary",
    )
    by_root = root_samples.repartition(n_tasks, "tree", "node").groupBy("tree", "node")
    return materialize_table(
        by_root.applyInArrow(
            lambda group: grower.subtree(group), f"{_NODES}, root int"
        ),
        "subtrees",
    )


def _renumber_subtree_nodes(
    subtrees: DataFrame, top_levels: list[list[_Node]]
) -> DataFrame:
    """Map subtree-local node IDs to tree-wide IDs. Roots keep their ID in ``top_levels``; other nodes are appended."""
    offsets = []
    next_ids = [len(top_nodes) for top_nodes in top_levels]
    for tree, root, n_nodes in sorted(
        subtrees.groupBy("tree", "root").count().collect()
    ):
        offsets.append((tree, root, next_ids[tree] - 1))
        next_ids[tree] += n_nodes - 1
    offsets_df = broadcast(
        create_local_df(subtrees.sparkSession, offsets, "tree int, root int, shift int")
    )
    id_columns = {
        "node": expr("if(node = 0, root, node + shift)"),
        "left": expr("if(left = 0, 0, left + shift)"),
    }
    return (
        subtrees.join(offsets_df, ["tree", "root"])
        .withColumns(id_columns)
        .drop("root", "shift")
    )


def grow_forest_nodes(
    training: TrainingSet,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    n_bins: int,
    seed: int,
) -> DataFrame:
    """Train a forest and return its node table, with class counts in ``statistics`` instead of ``votes``."""
    if min(n_trees, max_depth, min_leaf, n_bins - 1) < 1:
        raise ValueError(
            "A forest needs at least one tree, one level, one sample per leaf and two bins."
        )
    spark = training.samples.sparkSession
    top_levels = [[_Node(0)] for _ in range(n_trees)]
    grower = _TreeGrower(
        _compute_bin_edges(training, n_bins, seed),
        len(training.classes),
        max_depth,
        min_leaf,
        seed,
        top_levels,
    )
    blocks = _build_binned_blocks(training, grower)
    roots = _grow_top_levels(blocks, grower, training.n_rows)

    top_node_rows = [
        (
            tree,
            node_id,
            node.feature,
            grower.borders[node.feature, node.cut],
            node.left,
            node.gain,
            node.counts,
        )
        for tree, top_nodes in enumerate(top_levels)
        for node_id, node in enumerate(top_nodes)
        if node_id not in roots.get(tree, ())
    ]
    node_dfs = [create_local_df(spark, top_node_rows, _NODES)]
    n_batches = math.ceil(len(roots) / max(1, SAMPLES_PER_SHUFFLE // training.n_rows))
    for batch in range(n_batches):
        subtrees = _grow_subtrees(
            blocks,
            grower,
            dict(sorted(roots.items())[batch::n_batches]),
            training.n_rows,
        )
        node_dfs.append(_renumber_subtree_nodes(subtrees, top_levels))
        # Trigger a JVM GC: Spark only deletes shuffle files after the plan that references them is garbage collected.
        spark._jvm.System.gc()
    return union_all(node_dfs).selectExpr(
        "tree",
        "node",
        "feature",
        "if(left = 0, 0D, threshold) AS threshold",
        "if(left = 0, node, left) AS left",
        "if(left = 0, node, left + 1) AS right",
        f"bigint({' + '.join(f'statistics[{label}]' for label in range(grower.n_classes))}) AS n_samples",
        "gain",
        "statistics",
    )
