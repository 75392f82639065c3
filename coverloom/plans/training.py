"""Jobs that train, tune, validate and save the land-cover classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from coverloom.errors import TooFewSamplesError
from coverloom.functions.spectral import INDICES
from coverloom.functions.values import class_code, class_name, is_complete
from coverloom.learning.boosting import BoostingSettings, fit_boosted_trees
from coverloom.learning.classifier import Classifier, TrainingSet
from coverloom.learning.evaluation import (
    accuracy_by_model,
    confusion,
    evaluation_tables,
)
from coverloom.learning.forest import (
    ForestSettings,
    feature_importances,
    fit_forest,
    fit_forests,
)
from coverloom.learning.tuning import (
    CANDIDATE_PARAMS,
    SearchGrid,
    fold_scores,
    rank_candidates,
)
from coverloom.operators.bands import with_indices
from coverloom.operators.metrics import accuracy
from coverloom.operators.neighbourhood import (
    filter_to_neighbour_tiles,
    texture,
    texture_columns,
)
from coverloom.operators.polygons import (
    LABEL_EPSG_CODES,
    label_pixels,
    reproject_polygons,
)
from coverloom.operators.sampling import (
    MIN_FOLDS,
    SAMPLE_KEY,
    BalancedSplit,
    SplitConfig,
    balanced_split,
    deduplicate_samples,
    assign_stratified_folds,
    assign_folds_by_plot,
    per_class,
    safe_fold_count,
)
from coverloom.plans.labels import FEATURE, ingest_polygons, training_samples
from coverloom.plans.samples import read_usable_samples
from coverloom.runtime import checkpoint, run_in_parallel, union_all
from coverloom.sources.files import HadoopDirectory
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import BANDS, CLASSES, IMAGE_KEY, IMAGE_PIXEL_KEY, NIR

__all__ = [
    "forest_train",
    "model_save_reload",
    "forest_grid_search",
    "feature_importance_export",
    "train_from_label_files",
    "boosted_trees_train",
    "forest_with_texture",
    "forest_year_transfer",
    "forest_plot_cross_validation",
]

PIXEL_SAMPLE_KEY = (*IMAGE_PIXEL_KEY, "label")
# Feature columns for random forests trained on uploaded label polygons.
OUTLINE_FEATURES = BANDS + INDICES


def get_training_set(
    split: BalancedSplit, features: Sequence[str] = BANDS
) -> TrainingSet:
    return TrainingSet(split.train, split.n_train, tuple(features), split.key)


def train_on_field_samples(
    spark: SparkSession,
    data_dir: Inputs,
    rules: SplitConfig = SplitConfig(),
    settings: ForestSettings = ForestSettings(),
) -> Classifier:
    """Train the default twelve-band random forest on the training split of the class-balanced field samples."""
    return fit_forest(
        get_training_set(
            balanced_split(read_usable_samples(spark, data_dir), rules=rules)
        ),
        settings,
    )


def forest_train(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SplitConfig = SplitConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on a balanced split of the field samples, save it with test metrics and predict all samples."""
    samples = read_usable_samples(spark, data_dir)
    split = balanced_split(samples, rules=rules)
    forest = fit_forest(get_training_set(split), settings)
    predictions = forest.name_classes(split.mark(samples))
    with Output.of_job(spark, output_dir, "forest").replace() as release:
        release.write(
            "predictions",
            predictions.select("sample_id", "label", "subset", "predicted"),
        )
        metrics = evaluation_tables(
            release.read("predictions").filter("subset = 'test'")
        )
        run_in_parallel(
            spark, [lambda: forest.save(release), lambda: release.write_all(**metrics)]
        )
    return release.read("predictions")


def model_save_reload(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Save and reload the random forest, then compare both models' predictions on every complete field sample."""
    output = Output.of_job(spark, output_dir, "forest")
    trained_model = train_on_field_samples(spark, data_dir, settings=settings)
    with output.replace() as release:
        trained_model.save(release)
    loaded_model = Classifier.load(Output(spark, output.path))

    samples = deduplicate_samples(
        read_table(spark, data_dir, "field_samples").filter(is_complete())
    )
    original_predictions = trained_model.name_classes(samples, "predicted_before")
    return loaded_model.name_classes(
        original_predictions, "predicted_after"
    ).selectExpr(
        "sample_id",
        "predicted_before = predicted_after AS agrees",
        "predicted_before",
        "predicted_after",
    )


def tune_forest(
    split: BalancedSplit,
    features: Sequence[str],
    release: Release,
    grid: SearchGrid,
    n_folds: int | None,
    seed: int,
) -> Classifier:
    """Run a cross-validated grid search on the training split, then refit, evaluate and save the best random forest.

    Also writes the ``fold_scores`` and ``ranking`` tables to the release and records the ``n_folds`` used in its notes.
    """
    per_class_size = split.n_train // len(CLASSES)
    release.notes["n_folds"] = n_folds = n_folds or safe_fold_count(
        dict.fromkeys(CLASSES, per_class_size)
    )
    if per_class_size < n_folds:
        raise TooFewSamplesError(
            f"{per_class_size} training samples per class cannot fill {n_folds} folds"
        )
    training_set = get_training_set(split, features)
    samples_with_folds = checkpoint(
        assign_stratified_folds(split.train, split.key, n_folds, seed)
    )

    release.write(
        "fold_scores",
        fold_scores(replace(training_set, samples=samples_with_folds), n_folds, grid),
    )
    ranking = rank_candidates(release.read("fold_scores"))
    best_params = ranking.filter("score_rank = 1").select(*CANDIDATE_PARAMS).first()
    forest = fit_forest(training_set, ForestSettings(**best_params.asDict())).save(
        release
    )
    release.write_all(
        ranking=ranking, **evaluation_tables(forest.name_classes(split.test))
    )
    return forest


def forest_grid_search(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    grid: SearchGrid = SearchGrid(),
    n_folds: int | None = MIN_FOLDS,
    rules: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Rank hyperparameter candidates by cross-validated balanced accuracy, then refit, evaluate and save the best.

    If ``n_folds`` is None, uses the largest fold count that the training samples safely support.
    """
    split = balanced_split(read_usable_samples(spark, data_dir), rules=rules)
    with Output.of_job(spark, output_dir, "forest-search").replace() as release:
        tune_forest(split, BANDS, release, grid, n_folds, rules.seed)
    count_exprs = (
        f"{split.n_train}L AS n_train",
        f"{release.notes['n_folds']} AS n_folds",
    )
    return release.read("ranking").selectExpr(
        *CANDIDATE_PARAMS, *count_exprs, "mean_score", "std_score", "score_rank"
    )


def feature_importance_export(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank the bands and spectral indices by random forest feature importance and export the ranking as CSV."""
    samples = with_indices(read_usable_samples(spark, data_dir)).dropna(
        subset=list(INDICES)
    )
    forest = fit_forest(
        get_training_set(balanced_split(samples), BANDS + INDICES), settings
    )
    ranking = feature_importances(forest)
    lines = [
        "Feature,Importance",
        *[f"{row.feature},{row.importance}" for row in ranking.collect()],
    ]
    with Output.of_job(spark, output_dir, "feature-importance").replace() as release:
        HadoopDirectory(spark, release.path("ranking")).create(
            "feature_importance.csv", "\n".join(lines) + "\n"
        )
    return ranking


def extract_outline_samples(
    pixels: DataFrame, label_files: DataFrame, release: Release
) -> DataFrame:
    """Ingest the label files and return the pixels inside their polygons that have all ``OUTLINE_FEATURES``."""
    polygons = ingest_polygons(label_files, release, LABEL_EPSG_CODES).filter(
        col("label").isin(*CLASSES)
    )
    labelled_pixels = label_pixels(
        pixels.filter(is_complete()), reproject_polygons(polygons), FEATURE
    )
    return checkpoint(with_indices(labelled_pixels)).dropna(subset=list(INDICES))


def train_on_outlines(
    pixels: DataFrame,
    label_files: DataFrame,
    release: Release,
    rules: SplitConfig,
    settings: ForestSettings,
) -> tuple[Classifier, BalancedSplit]:
    """Train a random forest on ``extract_outline_samples`` output and save it with its samples, metrics and importances."""
    samples = extract_outline_samples(pixels, label_files, release)
    split = balanced_split(samples, PIXEL_SAMPLE_KEY, rules)
    forest = fit_forest(get_training_set(split, OUTLINE_FEATURES), settings).save(
        release
    )
    metrics = evaluation_tables(forest.name_classes(split.test))
    release.write_all(
        samples=split.mark(samples), importances=feature_importances(forest), **metrics
    )
    return forest, split


def train_from_label_files(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SplitConfig = SplitConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, evaluate and save a random forest from uploaded polygons and images, and return its confusion matrix."""
    pixels, label_files = read_tables(spark, data_dir, "image_pixels", "label_files")
    with Output.of_job(spark, output_dir, "forest").replace() as release:
        _, split = train_on_outlines(pixels, label_files, release, rules, settings)
    return release.read("confusion_matrix").select(
        "actual",
        "predicted",
        per_class(split.class_sizes, "actual").alias("n_samples"),
        col("n_samples").alias("n_test"),
    )


def boosted_trees_train(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train gradient-boosted trees and a random forest on the same split and compare their predictions per sample."""
    samples = read_usable_samples(spark, data_dir)
    split = balanced_split(samples)
    training_set = get_training_set(split)
    prediction_cols = {"boosted": "boosted_class", "forest": "forest_class"}
    with Output.of_job(spark, output_dir, "boosted-trees").replace() as release:
        boosted_trees, forest = run_in_parallel(
            spark,
            [
                lambda: fit_boosted_trees(training_set, boosting).save(release),
                lambda: fit_forest(training_set, settings),
            ],
        )
        predictions = boosted_trees.name_classes(
            split.mark(samples), prediction_cols["boosted"]
        )
        predictions = forest.name_classes(predictions, prediction_cols["forest"])
        release.write(
            "predictions",
            predictions.select(
                "sample_id", "label", "subset", *prediction_cols.values()
            ),
        )
        release.write(
            "accuracy",
            accuracy_by_model(
                release.read("predictions").filter("subset = 'test'"), prediction_cols
            ),
        )
    return release.read("predictions")


def forest_with_texture(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on spectral and neighbourhood texture features and compare it with a spectral-only baseline."""
    pixels, polygons = read_tables(spark, data_dir, "image_pixels", "label_polygons")
    labelled_pixels = checkpoint(
        training_samples(pixels, polygons.filter(col("label").isin(*CLASSES)))
    )
    textures = texture(
        filter_to_neighbour_tiles(pixels, labelled_pixels, IMAGE_KEY), IMAGE_KEY, NIR
    )
    samples = checkpoint(
        labelled_pixels.join(textures.hint("merge"), list(IMAGE_PIXEL_KEY))
    )
    split = balanced_split(samples, PIXEL_SAMPLE_KEY)
    feature_sets = (BANDS, (*BANDS, *texture_columns(NIR)))
    baseline_model, texture_model = fit_forests(
        [(get_training_set(split, features), settings) for features in feature_sets]
    )
    predictions = texture_model.name_classes(
        baseline_model.name_classes(split.mark(samples), "plain_class"), "texture_class"
    )
    predictions = predictions.select(
        *PIXEL_SAMPLE_KEY, f"{NIR}_std", "subset", "plain_class", "texture_class"
    )
    with Output.of_job(spark, output_dir, "texture-forest").replace() as release:
        run_in_parallel(
            spark,
            [
                lambda: texture_model.save(release),
                lambda: release.write("predictions", predictions),
            ],
        )
        test_predictions = release.read("predictions").filter("subset = 'test'")
        release.write(
            "accuracy",
            accuracy_by_model(
                test_predictions, {"plain": "plain_class", "texture": "texture_class"}
            ),
        )
    return release.read("predictions")


def forest_year_transfer(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    training_year: int = 2019,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on all samples from one year and evaluate how well it generalizes to the other years."""
    samples = read_usable_samples(spark, data_dir)
    train_samples = samples.filter(col("obs_year") == training_year)
    n_rows = train_samples.count()
    if n_rows == 0:
        raise TooFewSamplesError(
            f"There is no usable sample of {training_year} to train on"
        )
    forest = fit_forest(TrainingSet(train_samples, n_rows, BANDS, SAMPLE_KEY), settings)
    predictions = forest.name_classes(samples.filter(col("obs_year") != training_year))
    with Output.of_job(spark, output_dir, "year-transfer").replace() as release:
        release.write(
            "predictions",
            predictions.select("sample_id", "obs_year", "label", "predicted"),
        )
        release.write(
            "accuracy",
            accuracy(
                confusion(release.read("predictions"), ["obs_year"]), ["obs_year"]
            ),
        )
    return release.read("predictions")


def forest_plot_cross_validation(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate with folds grouped by plot, so leakage between neighbouring pixels cannot inflate accuracy.

    A low ``label_probability`` indicates a possibly mislabelled sample.
    """
    samples = checkpoint(
        assign_folds_by_plot(
            read_usable_samples(spark, data_dir), n_folds, settings.seed
        )
    )
    fold_sizes = dict(samples.groupBy("fold_no").count().collect())
    if len(fold_sizes) < 2:
        raise TooFewSamplesError(
            "Cross-validation needs usable samples from at least two plots"
        )
    full_dataset = TrainingSet(samples, sum(fold_sizes.values()), BANDS, SAMPLE_KEY)
    forests = fit_forests(
        [
            (full_dataset.without_fold(fold_no, full_dataset.n_rows - size), settings)
            for fold_no, size in fold_sizes.items()
        ]
    )

    def predict_fold(fold_no: int, forest: Classifier) -> DataFrame:
        predictions = forest.classify(
            samples.filter(col("fold_no") == fold_no), "code", "shares"
        ).select(
            "sample_id",
            "plot_id",
            "label",
            "fold_no",
            class_name("code").alias("predicted"),
            get("shares", class_code("label")).alias("label_probability"),
        )
        return checkpoint(predictions)

    fold_predictions = list(map(predict_fold, fold_sizes, forests))
    with Output.of_job(spark, output_dir, "plot-validation").replace() as release:
        release.write("predictions", union_all(fold_predictions).hint("rebalance"))
        release.write(
            "accuracy",
            accuracy(confusion(release.read("predictions"), ["fold_no"]), ["fold_no"]),
        )
    return release.read("predictions")
