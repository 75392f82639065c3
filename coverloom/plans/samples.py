"""Jobs that summarize the labelled field samples and split them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, stddev_pop

from coverloom.operators.bands import unpivot_bands
from coverloom.operators.quantiles import exact_quantiles
from coverloom.operators.sampling import (
    MIN_SAMPLES_PER_FOLD,
    SAMPLES_PER_CLASS,
    SEED,
    TEST_SHARE,
    undersample_classes,
    deduplicate_samples,
    encode_labels,
    summarize_fold_capacity,
    assign_stratified_folds,
    split_by_class,
    filter_usable_samples,
)
from coverloom.runtime import checkpoint
from coverloom.sources.tables import Inputs, read_table
from coverloom.vocabulary import BANDS

__all__ = [
    "class_counts_and_codes",
    "max_safe_folds",
    "balanced_sample",
    "stratified_split",
    "stratified_folds",
    "class_signatures",
]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def read_usable_samples(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return filter_usable_samples(read_table(spark, data_dir, "field_samples"))


def class_counts_and_codes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return each raw label in the field samples with its frequency and a code assigned in alphabetical order."""
    return encode_labels(
        deduplicate_samples(read_table(spark, data_dir, "field_samples"))
    )


def max_safe_folds(
    spark: SparkSession, data_dir: Inputs, *, min_per_fold: int = MIN_SAMPLES_PER_FOLD
) -> DataFrame:
    """Compute the maximum number of cross-validation folds that the rarest class can support."""
    return summarize_fold_capacity(read_usable_samples(spark, data_dir), min_per_fold)


def balanced_sample(
    spark: SparkSession,
    data_dir: Inputs,
    *,
    per_class: int = SAMPLES_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically undersample every class to exactly the same number of samples."""
    undersampled = undersample_classes(
        read_usable_samples(spark, data_dir), per_class_limit=per_class, seed=seed
    )
    return undersampled.rows.selectExpr("label", "int(draw_no)", "sample_id", *BANDS)


def stratified_split(
    spark: SparkSession,
    data_dir: Inputs,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the samples into training and test sets (80/20 by default), preserving class proportions."""
    split = split_by_class(
        read_usable_samples(spark, data_dir), test_share=test_share, seed=seed
    )
    return split.select("sample_id", "label", "n_class", "n_test", "subset")


def stratified_folds(
    spark: SparkSession,
    data_dir: Inputs,
    *,
    n_folds: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Assign the samples to shuffled, stratified folds, by default as many as the rarest class supports."""
    folds = assign_stratified_folds(
        read_usable_samples(spark, data_dir), n_folds=n_folds, seed=seed
    )
    return folds.select("sample_id", "label", "n_folds", "fold_no")


def class_signatures(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute each class's spectral signature as per-band statistics, to show which bands separate the classes."""
    samples = checkpoint(read_usable_samples(spark, data_dir).select("label", *BANDS))
    moments = samples.groupBy("label").agg(
        *[avg(band).alias(f"{band}_mean") for band in BANDS],
        *[stddev_pop(band).alias(f"{band}_std") for band in BANDS],
    )
    return unpivot_bands(
        exact_quantiles(samples, ["label"], BANDS, QUARTILES).join(moments, "label"),
        ["label"],
        n_samples="n_rows",
        mean_value="{0}_mean",
        std_value="{0}_std",
        **{name: f"{{0}}_{name}" for name in QUARTILES},
    )
