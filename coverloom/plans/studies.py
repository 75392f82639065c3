"""End-to-end study jobs, from uploaded training polygons and images to class maps and change detection."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, xxhash64

from coverloom.errors import TooFewSamplesError
from coverloom.functions.values import is_complete
from coverloom.learning.classifier import classify_pixels
from coverloom.learning.forest import ForestSettings, feature_importances
from coverloom.learning.tuning import SearchGrid
from coverloom.operators.bands import pivot_years, with_indices
from coverloom.operators.change import AFTER, BEFORE, transition_matrix
from coverloom.operators.metrics import cross_tabulate
from coverloom.operators.neighbourhood import majority_vote
from coverloom.operators.sampling import (
    MIN_FOLDS,
    SplitConfig,
    balanced_split,
    summarize_fold_capacity,
)
from coverloom.operators.scenes import utc_literal
from coverloom.plans.classification import CLASS_MAPS
from coverloom.plans.training import (
    OUTLINE_FEATURES,
    PIXEL_SAMPLE_KEY,
    extract_outline_samples,
    train_on_outlines,
    tune_forest,
)
from coverloom.runtime import create_local_df, union_all, ensure_min_parallelism
from coverloom.sources.images import ImageSet
from coverloom.sources.outputs import Output, Release
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import BANDS, CLASSES, IMAGE_KEY, IMAGE_PIXEL_KEY, METRE_GRID

__all__ = ["labels_to_change_maps", "publish_model_version", "retrain_on_new_labels"]

SMOOTHED_MAPS = ImageSet(
    "smoothed_maps",
    IMAGE_KEY,
    METRE_GRID,
    ["smoothed_code"],
    CLASSES,
    folders=["obs_year"],
)


def labels_to_change_maps(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    grid: SearchGrid = SearchGrid(),
    n_folds: int | None = MIN_FOLDS,
    rules: SplitConfig = SplitConfig(),
    before: int = BEFORE,
    after: int = AFTER,
) -> DataFrame:
    """Tune a random forest on pixels inside the uploaded polygons, classify and smooth each image, and detect change.

    Returns each pixel with its raw and majority-filtered class. Rows for year ``after`` also include the smoothed
    class from year ``before``. The model, its metrics, the raw and smoothed maps, and each site's change matrix
    are published as one release, which a rerun replaces.
    """
    pixels, label_files = read_tables(spark, data_dir, "image_pixels", "label_files")
    with Output.of_job(spark, output_dir, "change-study").replace(
        before=before, after=after
    ) as release:
        samples = extract_outline_samples(pixels, label_files, release)
        split = balanced_split(samples, PIXEL_SAMPLE_KEY, rules)
        forest = tune_forest(
            split, OUTLINE_FEATURES, release, grid, n_folds, rules.seed
        )
        release.write_all(
            class_counts=summarize_fold_capacity(samples),
            importances=feature_importances(forest),
        )

        maps = CLASS_MAPS.write(
            release,
            classify_pixels(ensure_min_parallelism(pixels), forest).drop(*BANDS),
        )
        smoothed = SMOOTHED_MAPS.write(
            release, majority_vote(maps.filter("classified"), IMAGE_KEY)
        )
        cells = pivot_years(
            smoothed,
            ["site_id", "cx", "cy"],
            ["smoothed_code"],
            {"before": before, "after": after},
        )
        transitions = cells.selectExpr(
            "site_id",
            "smoothed_code_before AS from_class",
            "smoothed_code_after AS to_class",
        )
        release.write("change_matrix", transition_matrix(transitions, "site_id"))

    before_code_expr = f"max(if(obs_year = {before}, smoothed_code, NULL)) OVER (PARTITION BY site_id, cx, cy)"
    classified = smoothed.selectExpr(
        *IMAGE_PIXEL_KEY,
        "true AS classified",
        "class_code",
        "smoothed_code",
        f"if(obs_year = {after}, {before_code_expr}, NULL) AS from_code",
    )
    return classified.unionByName(
        maps.filter("NOT classified"), allowMissingColumns=True
    )


def _fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    return str(df.agg(F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))).first()[0])


def get_version_output(version: Release) -> Output:
    """Return the output with a version's model, metrics and maps, which other jobs accept as model directory or input."""
    return Output(version.output.spark, version.path("versions"))


def get_current_version(output: Output) -> Release | None:
    """Return the latest completed version that is not marked ``refused``, or None."""
    return next(
        (
            version
            for version in reversed(output.releases())
            if "refused" not in version.notes
        ),
        None,
    )


def _pivot_classes_by_version(
    versions: dict[str, Release], *extra_dfs: DataFrame
) -> DataFrame:
    """Return one row per pixel, with a class column for each named version plus the columns of ``extra_dfs``."""
    maps = [
        get_version_output(version)
        .read("maps")
        .selectExpr(*IMAGE_PIXEL_KEY, f"class_code AS {name}")
        for name, version in versions.items()
    ]
    combined = union_all([*extra_dfs, *maps], allow_missing_columns=True)
    return combined.groupBy(*IMAGE_PIXEL_KEY).agg(
        *[F.max(name).alias(name) for name in combined.drop(*IMAGE_PIXEL_KEY).columns]
    )


def add_version(
    output: Output,
    data_dir: Inputs,
    uploaded_before: str | None,
    rules: SplitConfig,
    settings: ForestSettings,
) -> Release:
    """Publish a new model and maps, unless the latest version for this upload cutoff has the same inputs and parameters.

    The version's notes record its test ``accuracy`` or the reason it was ``refused``. The ``used_files`` table lists
    its label files, and ``moves`` counts class transitions per image relative to the previous accepted version.
    """
    pixels, label_files = read_tables(
        output.spark, data_dir, "image_pixels", "label_files"
    )
    if uploaded_before:
        label_files = label_files.filter(
            col("uploaded_at") < utc_literal(uploaded_before)
        )
    fingerprints = {
        "labels": _fingerprint(label_files.select("file_id", "class_field", "body")),
        "images": _fingerprint(pixels),
    }
    provenance = {"rules": asdict(rules), "settings": asdict(settings), **fingerprints}
    same_cutoff_versions = [
        version
        for version in output.releases()
        if version.notes["uploaded_before"] == uploaded_before
    ]
    if (
        same_cutoff_versions
        and same_cutoff_versions[-1].notes["made_with"] == provenance
    ):
        return same_cutoff_versions[-1]

    previous_version = get_current_version(output)
    with output.append(
        uploaded_before=uploaded_before, made_with=provenance
    ) as version:
        version.write(
            "used_files", label_files.select("file_id", "file_name", "uploaded_at")
        )
        try:
            with get_version_output(version).replace() as release:
                forest, _ = train_on_outlines(
                    pixels, label_files, release, rules, settings
                )
                CLASS_MAPS.write(
                    release,
                    classify_pixels(ensure_min_parallelism(pixels), forest).drop(
                        *BANDS
                    ),
                )
        except TooFewSamplesError as error:
            version.notes["refused"] = str(error)
            return version
        version.notes["accuracy"] = (
            release.read("accuracy").agg(first("accuracy")).first()[0]
        )
        if previous_version:
            transitions = _pivot_classes_by_version(
                {"from_class": previous_version, "to_class": version}
            )
            version.write(
                "moves",
                cross_tabulate(
                    transitions, IMAGE_KEY, "from_class", "to_class", "n_pixels"
                ),
            )
    return version


def publish_model_version(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    uploaded_before: str | None = None,
    rules: SplitConfig = SplitConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish a new version of the model and maps if labels, images or parameters changed, and list all versions."""
    output = Output.of_job(spark, output_dir, "model-versions")
    add_version(output, data_dir, uploaded_before, rules, settings)
    version_rows = [
        (
            version.number,
            version.notes.get("accuracy"),
            version.notes.get("refused"),
            version.path("versions"),
        )
        for version in output.releases()
    ]
    return create_local_df(
        spark,
        version_rows,
        "version int, accuracy double, refused string, folder string",
    )


def retrain_on_new_labels(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    late_from: str = "2024-07-01",
    rules: SplitConfig = SplitConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish one version trained on labels uploaded before ``late_from`` and one on all labels, and compare their maps.

    Class codes are null for a version that was rejected for having too few samples.
    """
    output = Output.of_job(spark, output_dir, "model-versions")
    upload_cutoffs = {"code_v1": late_from, "code_v2": None}
    versions = {
        name: add_version(output, data_dir, cutoff, rules, settings)
        for name, cutoff in upload_cutoffs.items()
    }
    pixels = with_indices(read_table(spark, data_dir, "image_pixels")).select(
        *IMAGE_PIXEL_KEY,
        is_complete(OUTLINE_FEATURES).alias("classifiable"),
        *[lit(None).cast("int").alias(name) for name in versions],
    )
    accepted_versions = {
        name: version
        for name, version in versions.items()
        if "refused" not in version.notes
    }
    return _pivot_classes_by_version(accepted_versions, pixels)
