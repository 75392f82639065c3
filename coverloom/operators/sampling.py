"""Reproducible stratified sampling, train/test splits and cross-validation folds with exact per-class sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
)

from coverloom.errors import TooFewSamplesError
from coverloom.functions.values import class_code, is_complete
from coverloom.operators.joins import LookupTable
from coverloom.operators.ranking import StratifiedRandomOrder, with_running_totals
from coverloom.runtime import checkpoint
from coverloom.vocabulary import BANDS, CLASSES

SEED = 42
SAMPLES_PER_CLASS = 10_000
TEST_SHARE = 0.2
# Cross-validation minimums: number of folds, and minority-class samples per fold.
MIN_FOLDS = 3
MIN_SAMPLES_PER_FOLD = 100

SAMPLE_KEY = ("sample_id",)


def deduplicate_samples(samples: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate samples. Including the label in the key lets Spark use hash instead of sort aggregation.

    Input already partitioned by ``within`` is not shuffled again. Duplicates must match on those columns.
    """
    return samples.dropDuplicates([*SAMPLE_KEY, "label", *within])


def filter_usable_samples(
    samples: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return distinct field samples with all twelve bands and a label that exactly matches one of ``classes``."""
    return deduplicate_samples(
        samples.filter(col("label").isin(*classes) & is_complete(BANDS))
    )


def per_class(values: Mapping[str, int], label_col: str = "label") -> Column:
    """Map each row's class label to its entry in ``values``."""
    return get(lit(list(values.values())), class_code(label_col, list(values))).cast(
        "long"
    )


def _holdout_size(n_samples: int, fraction: float) -> int:
    return int(n_samples * fraction + 0.5)


@dataclass(frozen=True)
class BalancedSample:
    """A sample of ``size`` rows per class, numbered from 1 in ``draw_no``, with the class sizes before sampling."""

    rows: DataFrame
    size: int
    class_sizes: dict[str, int]


def undersample_classes(
    samples: DataFrame,
    key_cols: Sequence[str] = SAMPLE_KEY,
    per_class_limit: int = SAMPLES_PER_CLASS,
    seed: int = SEED,
    classes: Sequence[str] = CLASSES,
) -> BalancedSample:
    """Sample ``per_class_limit`` rows per class without replacement, capped at the minority class size."""
    order = StratifiedRandomOrder(
        samples.filter(col("label").isin(*classes)), "label", key_cols, f"draw {seed}"
    )
    class_sizes = {label: order.sizes[label] for label in classes}
    size = min(per_class_limit, *class_sizes.values())
    return BalancedSample(order.ranked("draw_no", first=size), size, class_sizes)


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split settings: maximum samples per class, test fraction and random seed."""

    per_class: int = SAMPLES_PER_CLASS
    test_share: float = TEST_SHARE
    seed: int = SEED


@dataclass(frozen=True)
class BalancedSplit:
    """A class-balanced split. The ``subset`` column of ``rows`` is 'train' or 'test'."""

    rows: DataFrame
    key: tuple[str, ...]
    n_train: int
    n_test: int
    class_sizes: dict[str, int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("subset = 'test'")

    def mark(self, samples: DataFrame) -> DataFrame:
        """Add ``subset`` to the original samples, using 'unused' for rows that were not selected."""
        assignments = LookupTable.of_size(
            self.rows.select(*self.key, "subset"), self.n_train + self.n_test
        )
        return assignments.join(samples, self.key, "left").fillna("unused", ["subset"])


def balanced_split(
    samples: DataFrame,
    key_cols: Sequence[str] = SAMPLE_KEY,
    rules: SplitConfig = SplitConfig(),
    classes: Sequence[str] = CLASSES,
) -> BalancedSplit:
    """Balance the classes by undersampling and hold out the same fraction of each for testing."""
    balanced = undersample_classes(
        samples, key_cols, rules.per_class, rules.seed, classes
    )
    empty_classes = [label for label, size in balanced.class_sizes.items() if size == 0]
    if empty_classes:
        raise TooFewSamplesError(
            f"No usable sample of {', '.join(empty_classes)}; every class needs at least one"
        )
    n_test = _holdout_size(balanced.size, rules.test_share)
    split_df = balanced.rows.withColumn(
        "subset", expr(f"if(draw_no <= {n_test}, 'test', 'train')")
    )
    n_classes = len(classes)
    return BalancedSplit(
        checkpoint(split_df),
        tuple(key_cols),
        n_classes * (balanced.size - n_test),
        n_classes * n_test,
        balanced.class_sizes,
    )


def split_by_class(
    samples: DataFrame,
    key_cols: Sequence[str] = SAMPLE_KEY,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Add ``n_class``, ``n_test`` and ``subset``, assigning exactly ``n_test`` rows of each class to 'test'."""
    order = StratifiedRandomOrder(
        samples.filter(col("label").isin(*classes)), "label", key_cols, f"split {seed}"
    )
    class_sizes = {label: order.sizes[label] for label in classes}
    test_sizes = {
        label: _holdout_size(size, test_share) for label, size in class_sizes.items()
    }
    ranked = order.ranked("place").withColumns(
        {"n_class": per_class(class_sizes), "n_test": per_class(test_sizes)}
    )
    return ranked.selectExpr(
        "* EXCEPT (place)", "if(place <= n_test, 'test', 'train') AS subset"
    )


def safe_fold_count(
    class_sizes: Mapping[str, int], min_per_fold: int = MIN_SAMPLES_PER_FOLD
) -> int:
    """Return the maximum number of folds with at least ``min_per_fold`` minority-class samples each.

    Raises ``TooFewSamplesError`` if this is below ``MIN_FOLDS``.
    """
    n_folds = min(class_sizes.values()) // min_per_fold
    if n_folds < MIN_FOLDS:
        raise TooFewSamplesError(
            f"{MIN_FOLDS} folds need {MIN_FOLDS * min_per_fold} samples of every class; found {dict(class_sizes)}"
        )
    return n_folds


def assign_stratified_folds(
    samples: DataFrame,
    key_cols: Sequence[str] = SAMPLE_KEY,
    n_folds: int | None = None,
    seed: int = SEED,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Assign each class's samples round-robin to ``n_folds`` folds (``fold_no``).

    By default, use as many folds as the minority class supports, but at least ``MIN_FOLDS``.
    """
    order = StratifiedRandomOrder(
        samples.filter(col("label").isin(*classes)), "label", key_cols, f"folds {seed}"
    )
    if n_folds is None:
        n_folds = max(
            MIN_FOLDS,
            min(order.sizes[label] for label in classes) // MIN_SAMPLES_PER_FOLD,
        )
    return order.ranked("place").selectExpr(
        "* EXCEPT (place)",
        f"{n_folds} AS n_folds",
        f"int((place - 1) % {n_folds}) AS fold_no",
    )


def assign_folds_by_plot(
    samples: DataFrame, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign folds (``fold_no``) grouped by plot. A sample without a ``plot_id`` is treated as its own plot."""
    plot_keys = ["has_plot", "plot"]
    keyed = samples.selectExpr(
        "*", "plot_id IS NOT NULL AS has_plot", "coalesce(plot_id, sample_id) AS plot"
    )
    plots = keyed.select(*plot_keys).distinct().withColumn("stratum", lit("all"))
    order = StratifiedRandomOrder(plots, "stratum", plot_keys, f"plots {seed}")
    folds = order.ranked("place").selectExpr(
        *plot_keys, f"int((place - 1) % {n_folds}) AS fold_no"
    )
    return (
        LookupTable.of_size(folds, order.sizes["all"])
        .join(keyed, plot_keys, spread_by=SAMPLE_KEY)
        .drop(*plot_keys)
    )


def summarize_fold_capacity(
    samples: DataFrame,
    min_per_fold: int = MIN_SAMPLES_PER_FOLD,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return each class's size, a minority-class flag, and the number of folds the minority class supports."""
    sizes = samples.agg(
        array(*[count_if(col("label") == label) for label in classes]).alias("sizes")
    )
    size_by_class = map_from_arrays(lit(list(classes)), "sizes")
    counts = sizes.select(
        array_min("sizes").alias("rarest"),
        explode(size_by_class).alias("label", "n_samples"),
    )
    return counts.selectExpr(
        "label",
        "n_samples",
        "n_samples = rarest AS is_rarest",
        f"rarest DIV {min_per_fold} AS max_folds",
        f"rarest DIV {min_per_fold} >= {MIN_FOLDS} AS enough",
    )


def encode_labels(samples: DataFrame) -> DataFrame:
    """Return each distinct label with its zero-based alphabetical code, count and fraction of labelled samples."""
    counts = checkpoint(
        samples.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("n_samples"))
    )
    total = counts.agg(F.sum("n_samples")).first()[0]
    return with_running_totals(counts, [], ["label"], place=lit(1)).select(
        "label",
        expr("int(place - 1) AS label_code"),
        "n_samples",
        (col("n_samples") / lit(total)).alias("sample_share"),
    )
