"""Unit tests for the models, using small synthetic datasets."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.sql.functions import col, expr, lit

from coverloom.errors import MissingInputError, SchemaMismatchError
from coverloom.learning import classifier, convnet, trees
from coverloom.learning import forest as forests
from coverloom.learning.boosting import BoostingSettings, fit_boosted_trees
from coverloom.learning.classifier import (
    Classifier,
    TrainingSet,
    classify_pixels,
    feature_vector,
)
from coverloom.learning.clustering import ClusterSettings, fit_clusters
from coverloom.learning.forest import ForestSettings, feature_importances, fit_forest
from coverloom.learning.tuning import (
    CANDIDATE_PARAMS,
    SearchGrid,
    candidate_predictions,
    rank_candidates,
)
from coverloom.operators.bands import with_indices
from coverloom.runtime import create_local_df
from coverloom.sources.outputs import Output
from coverloom.sources.tables import read_table
from coverloom.streaming.images import PixelClassificationJob
from coverloom.streaming.runner import read_backfill
from coverloom.vocabulary import CLASSES
from tests.support import assert_same_rows, image_pixel, collect_sorted_rows

FEATURES = ("b4", "b8", "b11")
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=12)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build a training set labelled by (b4, b8) quadrant, with 10% random labels. b11 is a noise feature."""
    rng = np.random.default_rng(8)
    values = rng.random((600, 3))
    class_codes = np.where(
        rng.random(600) < 0.1, rng.integers(4, size=600), (values[:, :2] > 0.5) @ [1, 2]
    )
    rows = [(n, *values[n], CLASSES[code]) for n, code in enumerate(class_codes)]
    samples_df = create_local_df(
        spark, rows, "sample_id bigint, b4 double, b8 double, b11 double, label string"
    )
    return TrainingSet(samples_df, len(rows), FEATURES, ("sample_id",))


@pytest.fixture(scope="module")
def forest(training) -> Classifier:
    return fit_forest(training, SMALL_FOREST_SETTINGS)


def predict_probabilities(model: Classifier, samples_df) -> list[tuple]:
    return collect_sorted_rows(
        model.classify(samples_df, probabilities="shares"), "sample_id", "shares"
    )


def compute_expected_votes(
    nodes: dict, values, n_trees: int, max_depth: int, min_split: int
) -> np.ndarray:
    votes = np.zeros(len(CLASSES))
    for tree in range(n_trees):
        node, depth = nodes[tree, 0], 0
        while (
            node.left != node.node
            and node.n_samples >= min_split
            and (max_depth == 0 or depth < max_depth)
        ):
            node = nodes[
                tree,
                node.left if values[node.feature] <= node.threshold else node.right,
            ]
            depth = depth + 1
        votes += node.votes
    return votes


def test_forest_matches_mllib_random_forest(training):
    estimator = RandomForestClassifier(
        numTrees=12,
        maxDepth=30,
        featureSubsetStrategy="sqrt",
        seed=SMALL_FOREST_SETTINGS.seed,
    )
    mllib_model = estimator.fit(training.vectors())
    model = fit_forest(training, SMALL_FOREST_SETTINGS, n_groves=1)
    thresholds_df = model.nodes.select(
        *[col("threshold").alias(name) for name in FEATURES]
    ).distinct()
    spectra_df = training.samples.selectExpr(
        "b11 AS b4", "b4 AS b8", "b8 AS b11"
    ).union(thresholds_df)
    scored_df = model.classify(model.classify(spectra_df), "likeliest", "shares")
    for row in mllib_model.transform(
        scored_df.withColumn("features", feature_vector(FEATURES))
    ).collect():
        assert row.class_code == row.likeliest == row.prediction
        assert row.shares == pytest.approx(row.probability.toArray())
    importances = [
        importance
        for _, importance in collect_sorted_rows(
            feature_importances(model), "feature_no", "importance"
        )
    ]
    assert importances == pytest.approx(mllib_model.featureImportances.toArray())


def test_boosted_trees_match_mllib_one_vs_rest(training):
    estimator = OneVsRest(
        classifier=GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.9), parallelism=4
    )
    model = fit_boosted_trees(
        training, BoostingSettings(n_trees=3, max_depth=3, learning_rate=0.9)
    )
    scored_df = model.classify(training.samples.drop("label")).withColumn(
        "features", feature_vector(FEATURES)
    )
    rows = estimator.fit(training.vectors()).transform(scored_df).collect()
    assert len(rows) == training.n_rows and all(
        row.class_code == row.prediction for row in rows
    )


def test_subforests_merge_into_one_forest_of_distinct_trees(forest):
    assert collect_sorted_rows(forest.nodes.filter("node = 0"), "tree") == [
        (tree,) for tree in range(SMALL_FOREST_SETTINGS.n_trees)
    ]
    assert (
        len(
            {
                tree.threshold.tobytes()
                for tree in forest.trees(range(SMALL_FOREST_SETTINGS.n_trees))
            }
        )
        == SMALL_FOREST_SETTINGS.n_trees
    )
    ranking = feature_importances(forest).collect()
    assert ranking[-1].feature == "b11"
    assert sum(row.importance for row in ranking) == pytest.approx(1)


@pytest.mark.parametrize("rows_per_task", [50, 50_000])
def test_fit_is_independent_of_row_order_and_partitioning(
    training, monkeypatch, rows_per_task
):
    monkeypatch.setattr(classifier, "TRAINING_ROWS_PER_TASK", rows_per_task)
    reordered = replace(
        training, samples=training.samples.orderBy("b11").repartition(5)
    )
    expected, actual = (
        predict_probabilities(
            fit_forest(dataset, SMALL_FOREST_SETTINGS), training.samples
        )
        for dataset in (training, reordered)
    )
    assert expected == actual


def test_multi_pass_scoring_matches_single_pass(training, forest, monkeypatch):
    df = training.samples.withColumn("b8", expr("if(sample_id = 7, NULL, b8)"))
    single_pass_df = forest.classify(df, probabilities="shares").selectExpr(
        "sample_id", "class_code", "shares[1]"
    )
    monkeypatch.setattr(classifier, "NODES_PER_PASS", forest.nodes.count() // 2)
    multi_pass_df = forest.classify(df, probabilities="shares").selectExpr(
        "sample_id", "class_code", "shares[1]"
    )
    assert_same_rows(multi_pass_df, single_pass_df)
    assert_same_rows(
        forest.classify(df).select("sample_id", "class_code"),
        single_pass_df.select(single_pass_df.columns[:2]),
    )


def test_packed_trees_preserve_votes_and_use_less_memory(training, forest):
    unpacked_trees = forest.trees(range(SMALL_FOREST_SETTINGS.n_trees))
    packed_trees = trees.collect_packed_trees(forest.nodes)
    threshold_values = np.repeat(
        unpacked_trees[0].threshold[:, None], len(FEATURES), axis=1
    )
    values = np.vstack([training.samples.select(*FEATURES).collect(), threshold_values])
    for tree, packed in zip(unpacked_trees, packed_trees, strict=True):
        assert np.array_equal(packed.vote(values), tree.vote(values))
        assert 2 * sum(arr.nbytes for arr in vars(packed).values()) < sum(
            arr.nbytes for arr in vars(tree).values()
        )


def test_large_model_supports_streaming_classification(
    spark, tables, output_dir, forest, monkeypatch
):
    input_dir = tables(
        image_pixels=[image_pixel(x, 0, 0.9, b4=x / 9) for x in range(9)]
    )
    expected = collect_sorted_rows(
        classify_pixels(read_table(spark, input_dir, "image_pixels"), forest),
        "cx",
        "class_code",
    )
    monkeypatch.setattr(classifier, "NODES_PER_PASS", forest.nodes.count() // 2)
    job = PixelClassificationJob(Output(spark, output_dir))
    job.start(
        read_backfill(job.output, input_dir, "image_pixels"), forest
    ).awaitTermination()
    assert collect_sorted_rows(job.read(), "cx", "class_code") == expected


def test_forest_fits_trees_in_batches_on_large_training_sets(training, monkeypatch):
    monkeypatch.setattr(forests, "SAMPLES_IN_GROWING_TREES", 2 * training.n_rows)
    batch_sizes = []
    original_saved_nodes = forests.saved_nodes

    def saved_nodes_spy(spark, model):
        batch_sizes.append(model.getNumTrees)
        return original_saved_nodes(spark, model)

    monkeypatch.setattr(forests, "saved_nodes", saved_nodes_spy)
    fitted_model = fit_forest(
        training, ForestSettings(n_trees=5, max_depth=2), n_groves=1
    )
    assert batch_sizes == [2, 2, 1] and collect_sorted_rows(
        fitted_model.nodes.filter("node = 0"), "tree"
    ) == [(tree,) for tree in range(5)]


def test_unknown_saved_tree_schema_is_rejected(spark):
    with pytest.raises(SchemaMismatchError, match="leftChild"):
        trees._select_saved_fields(
            spark.sql(
                "SELECT 0 AS treeID, named_struct('id', 0, 'left', 1) AS nodeData"
            )
        )


def test_model_can_be_saved_overwritten_and_loaded(spark, training, forest, tmp_path):
    output = Output(spark, str(tmp_path / "new" / "folder"))
    with pytest.raises(MissingInputError, match="No model"):
        Classifier.load(output)
    for model in (
        fit_forest(replace(training, features=("b11",)), ForestSettings(n_trees=1)),
        forest,
    ):
        with output.replace() as release:
            model.save(release)
    loaded = Classifier.load(Output(spark, output.path))
    assert (loaded.features, loaded.classes, loaded.parameters["n_trees"]) == (
        FEATURES,
        CLASSES,
        SMALL_FOREST_SETTINGS.n_trees,
    )
    assert predict_probabilities(loaded, training.samples) == predict_probabilities(
        forest, training.samples
    )


def test_pixels_with_missing_features_are_unclassified(spark, tables, forest):
    pixels = [
        image_pixel(0, 0, 0.9, b1=None),
        image_pixel(1, 0, 0.9, b4=np.nan),
        image_pixel(2, 0, None),
    ]
    pixels += [image_pixel(3, 0, 0.9, b1=-0.1), image_pixel(4, 0, 0.9)]
    pixels_df = read_table(spark, tables(image_pixels=pixels), "image_pixels")
    assert collect_sorted_rows(
        classify_pixels(pixels_df, forest).filter("classified"), "cx"
    ) == [(0,), (3,), (4,)]
    assert collect_sorted_rows(
        classify_pixels(pixels_df, forest, positive_only=True).filter("classified"),
        "cx",
    ) == [(4,)]
    with pytest.raises(SchemaMismatchError, match="b8"):
        classify_pixels(pixels_df.drop("b8"), forest)


def test_spectral_indices_are_derived_when_model_requires_them(spark, tables, training):
    samples_df = with_indices(
        training.samples.withColumns({"b2": lit(0.1), "b3": lit(0.1)})
    )
    model = fit_forest(
        replace(training, samples=samples_df, features=("b4", "ndvi")),
        SMALL_FOREST_SETTINGS,
    )
    pixels_df = read_table(
        spark, tables(image_pixels=[image_pixel(0, 0, 0.3, b8=0.9)]), "image_pixels"
    )
    assert collect_sorted_rows(classify_pixels(pixels_df, model), "class_code") == [
        (2,)
    ]


def test_min_split_prunes_trees(training, forest):
    nodes = {(row.tree, row.node): row for row in forest.nodes.collect()}
    pruned_model = fit_forest(training, replace(SMALL_FOREST_SETTINGS, min_split=20))
    for row in pruned_model.classify(
        training.samples, probabilities="shares"
    ).collect():
        expected = compute_expected_votes(
            nodes,
            [row[name] for name in FEATURES],
            SMALL_FOREST_SETTINGS.n_trees,
            0,
            20,
        )
        assert row.shares == pytest.approx(expected / SMALL_FOREST_SETTINGS.n_trees)


def test_each_candidate_is_scored_with_its_own_hyperparameters(training, forest):
    grid = SearchGrid(
        n_trees=(4, 12), max_depth=(0, 3), min_split=(2, 30), min_leaf=(1,)
    )
    predictions = candidate_predictions(forest, training.samples, grid).collect()

    nodes = {(row.tree, row.node): row for row in forest.nodes.collect()}
    values = {
        row.sample_id: [row[name] for name in FEATURES]
        for row in training.samples.collect()
    }
    assert len(predictions) == 8 * training.n_rows
    for row in predictions:
        votes = compute_expected_votes(
            nodes, values[row.sample_id], row.n_trees, row.max_depth, row.min_split
        )
        assert votes[row.predicted] == pytest.approx(votes.max())


def test_score_ties_are_broken_by_ascending_hyperparameters(spark):
    scores = [
        (n_trees, 0, 2, min_leaf, score)
        for n_trees, min_leaf in product((200, 100), (2, 1))
        for score in (0.7, 0.9)
    ]
    schema = "".join(f"{name} int, " for name in CANDIDATE_PARAMS) + "score double"
    scores_df = create_local_df(spark, [*scores, (300, 0, 2, 1, 0.95)], schema)
    ranking = rank_candidates(scores_df).orderBy("score_rank").collect()
    assert [(row.n_trees, row.min_leaf) for row in ranking] == [
        (300, 1),
        (100, 1),
        (100, 2),
        (200, 1),
        (200, 2),
    ]
    assert (ranking[1].mean_score, ranking[1].std_score) == pytest.approx((0.8, 0.1))


@pytest.mark.parametrize(
    "levels",
    [
        [],
        [0.3],
        [0.3, 0.1, 0.2],
        [0.1, 0.1001, 0.1002, 0.1003, 0.1004, 0.1005, 50.0, 9_000.0],
    ],
)
def test_up_to_k_distinct_spectra_form_separate_clusters(spark, tables, levels):
    pixels = [
        image_pixel(x, y, level) for x, level in enumerate(levels) for y in range(50)
    ]
    pixels_df = read_table(spark, tables(image_pixels=pixels), "image_pixels")
    model = fit_clusters(pixels_df, 8)
    assignments_df = model.assign(pixels_df, "number")
    assert collect_sorted_rows(
        assignments_df.select("number", "b8").distinct()
    ) == list(enumerate(sorted(levels)))
    assert collect_sorted_rows(model.summary, "n_members") == [(50,)] * len(levels)


def test_clustering_reports_convergence_status(spark, tables):
    pixels_df = read_table(
        spark,
        tables(image_pixels=[image_pixel(x, 0, x / 50) for x in range(50)]),
        "image_pixels",
    )
    assert fit_clusters(pixels_df, 2).converged
    with pytest.warns(UserWarning, match="not converged"):
        unconverged_model = fit_clusters(
            pixels_df, 2, ClusterSettings(max_iterations=1)
        )
    assert (
        collect_sorted_rows(unconverged_model.summary, "n_iterations", "converged")
        == [(1, False)] * 2
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(9)
    weights = [rng.normal(0, 0.3, shape) for shape in ((109, 3), (28, 5), (6, 4))]
    patches = rng.normal(size=(6, *convnet.PATCH_SHAPE))
    class_codes = rng.integers(4, size=6)

    def compute_loss() -> float:
        return -np.log(
            convnet.forward(weights, patches)[1][np.arange(6), class_codes]
        ).mean()

    for layer, gradient in zip(
        weights, convnet.compute_gradients(weights, patches, class_codes)
    ):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            layer[index] -= 1e-7
