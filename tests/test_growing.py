"""Tests for large-scale random forest training, using synthetic samples and lowered size thresholds."""

from dataclasses import replace

import numpy as np
import pytest

from coverloom.learning import forest as forests
from coverloom.learning import growing
from coverloom.learning.classifier import TrainingSet
from coverloom.learning.forest import ForestSettings, feature_importances, fit_forest
from coverloom.plans.training import forest_plot_cross_validation
from coverloom.runtime import create_local_df
from coverloom.vocabulary import CLASSES
from tests.support import field_sample, collect_sorted_rows

FEATURES = ("b4", "b8", "b11")
FOREST_SETTINGS = ForestSettings(n_trees=6, max_depth=7, min_leaf=2)


@pytest.fixture(autouse=True)
def few_samples_are_many(monkeypatch):
    monkeypatch.setattr(forests, "MLLIB_SAMPLES", 0)
    monkeypatch.setattr(forests, "RandomForestClassifier", None)
    monkeypatch.setattr(growing, "MIN_BLOCKS", 3)
    monkeypatch.setattr(growing, "SUBTREE_SAMPLES", 1_200)
    monkeypatch.setattr(growing, "SUBTREES_PER_TASK", 1)
    monkeypatch.setattr(growing, "SAMPLES_PER_SHUFFLE", 6_000)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build a training set labelled by (b4, b8) quadrant, with 10% random labels and b11 as a noise feature."""
    rng = np.random.default_rng(8)
    values = rng.random((2_000, 3))
    class_codes = np.where(
        rng.random(2_000) < 0.1,
        rng.integers(4, size=2_000),
        (values[:, :2] > 0.5) @ [1, 2],
    )
    rows = [(n, *values[n], CLASSES[code]) for n, code in enumerate(class_codes)]
    samples_df = create_local_df(
        spark, rows, "sample_id bigint, b4 double, b8 double, b11 double, label string"
    )
    return TrainingSet(samples_df, len(rows), FEATURES, ("sample_id",))


def test_top_levels_and_subtrees_merge_into_valid_trees(training):
    forest = fit_forest(training, FOREST_SETTINGS)
    rows = forest.nodes.collect()
    for tree in range(FOREST_SETTINGS.n_trees):
        nodes = sorted(
            (row for row in rows if row.tree == tree), key=lambda row: row.node
        )
        class_counts = np.array(
            [np.multiply(node.votes, node.n_samples) for node in nodes]
        )
        impurity = [
            node.n_samples * (1 - np.square(node.votes).sum()) for node in nodes
        ]
        depths = {0: 0}
        for node in (node for node in nodes if node.left != node.node):
            depths[node.left] = depths[node.right] = depths[node.node] + 1
            assert class_counts[node.node] == pytest.approx(
                class_counts[node.left] + class_counts[node.right]
            )
            assert (
                0
                < node.gain
                == pytest.approx(
                    impurity[node.node] - impurity[node.left] - impurity[node.right]
                )
            )
        assert (
            sorted(depths) == [node.node for node in nodes] == list(range(len(nodes)))
        )
        assert max(depths.values()) == FOREST_SETTINGS.max_depth
        assert min(node.n_samples for node in nodes) == FOREST_SETTINGS.min_leaf
        assert nodes[0].n_samples == pytest.approx(training.n_rows, rel=0.1)
    assert len({row.n_samples for row in rows if row.node == 0}) > 1
    assert feature_importances(forest).collect()[-1].feature == "b11"
    predictions_df = forest.classify(
        training.samples.selectExpr("b11 AS b4", "b4 AS b8", "b8 AS b11")
    )
    assert (
        predictions_df.filter("class_code = int(b4 > 0.5) + 2 * int(b8 > 0.5)").count()
        > 0.95 * training.n_rows
    )


def test_node_sample_counts_match_decision_paths(training, monkeypatch):
    monkeypatch.setattr(growing, "_COPIES", np.ones_like(growing._COPIES))
    values = np.array(training.samples.select(*FEATURES).collect())
    for tree in fit_forest(training, ForestSettings(n_trees=2)).trees(range(2)):
        visit_counts = np.zeros(len(tree.n_samples), int)
        for sample in values:
            node, parent = 0, None
            while node != parent:
                visit_counts[node] += 1
                parent = node
                node = tree.children[
                    node, int(sample[tree.feature[node]] > tree.threshold[node])
                ]
        assert visit_counts.tolist() == tree.n_samples.tolist()


def test_training_is_independent_of_row_order_and_partitioning(training):
    reordered = replace(
        training, samples=training.samples.orderBy("b11").repartition(5)
    )
    expected_df, actual_df = (
        fit_forest(training_set, replace(FOREST_SETTINGS, n_trees=2)).nodes
        for training_set in (training, reordered)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


@pytest.mark.parametrize(
    "columns",
    [(*FEATURES, "'Water' AS label"), (*[f"1D AS {b}" for b in FEATURES], "label")],
)
def test_constant_labels_or_features_produce_single_leaf(training, columns):
    constant_training = replace(
        training, samples=training.samples.selectExpr("sample_id", *columns)
    )
    nodes_df = fit_forest(constant_training, ForestSettings(n_trees=2)).nodes
    assert collect_sorted_rows(nodes_df, "tree", "node", "left", "right") == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
    ]


def test_plot_cross_validation_runs_without_mllib(spark, tables):
    samples = [
        field_sample(n, CLASSES[n % 4], n % 4 / 10, plot_id=n // 8) for n in range(240)
    ]
    input_dir = tables(field_samples=samples + samples[:9])
    settings = ForestSettings(n_trees=3)
    predictions_df = forest_plot_cross_validation(
        spark, input_dir, n_folds=2, settings=settings
    )
    expected = [(n, CLASSES[n % 4], 1.0) for n in range(240)]
    assert (
        collect_sorted_rows(
            predictions_df, "sample_id", "predicted", "label_probability"
        )
        == expected
    )
