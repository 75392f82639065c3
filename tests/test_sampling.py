from collections import Counter

import numpy as np
import pytest

from coverloom.errors import TooFewSamplesError
from coverloom.operators.sampling import (
    SplitConfig,
    balanced_split,
    assign_folds_by_plot,
    safe_fold_count,
)
from coverloom.plans import samples
from tests.support import field_sample, collect_sorted_rows, write_tables

CLASS_SIZES = {"Barren": 1_003, "Builtup": 712, "Vegetation": 2_000, "Water": 458}


def make_labelled_rows() -> list[dict]:
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    rows = [
        field_sample(n, label, n / 10, plot_id=n // 30 if n % 50 else None)
        for n, label in enumerate(labels)
    ]
    return rows + [
        field_sample(-1, "water"),
        field_sample(-2, None),
        field_sample(-3, "Water", b5=np.nan),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("samples"), field_samples=make_labelled_rows()
    )


@pytest.mark.parametrize("limit, size", [(10_000, 458), (100, 100)])
def test_balanced_sample_has_exact_class_sizes(spark, folder, limit, size):
    sampled_pdf = samples.balanced_sample(spark, folder, per_class=limit).toPandas()
    assert sorted(zip(sampled_pdf.label, sampled_pdf.draw_no)) == [
        (label, n + 1) for label in CLASS_SIZES for n in range(size)
    ]
    assert sampled_pdf.sample_id.is_unique and sampled_pdf.sample_id.min() >= 0
    assert (sampled_pdf.b12 == sampled_pdf.sample_id / 10).all()


def test_sampling_is_uniform_and_depends_on_seed(spark, folder):
    def sample_vegetation_indices(seed: int) -> set[int]:
        rows = (
            samples.balanced_sample(spark, folder, seed=seed)
            .where("label = 'Vegetation'")
            .collect()
        )
        return {row.sample_id - 1_715 for row in rows}

    first = sample_vegetation_indices(42)
    second = sample_vegetation_indices(43)
    assert all(
        abs(n - 458 / 4) < 35 for n in Counter(index // 500 for index in first).values()
    )
    assert len(first & second) < 150


def test_stratified_split_holds_out_20_percent_of_each_class(spark, folder):
    split_df = samples.stratified_split(spark, folder)
    assert split_df.count() == sum(CLASS_SIZES.values())
    assert Counter(
        collect_sorted_rows(
            split_df.where("subset = 'test'"), "label", "n_class", "n_test"
        )
    ) == {
        (label, size, round(size / 5)): round(size / 5)
        for label, size in CLASS_SIZES.items()
    }


def test_folds_differ_by_at_most_one_sample_per_class(spark, folder):
    folds_pdf = samples.stratified_folds(spark, folder).toPandas()
    sizes = folds_pdf.groupby(["label", "fold_no"]).size().unstack()
    assert set(folds_pdf.n_folds) == {4} and list(sizes.columns) == [0, 1, 2, 3]
    assert sizes.sum(axis=1).to_dict() == CLASS_SIZES
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


@pytest.mark.parametrize(
    "job", [samples.balanced_sample, samples.stratified_split, samples.stratified_folds]
)
def test_sampling_is_invariant_to_row_order_duplicates_and_partitioning(
    spark, folder, tables, job
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    reordered_dir = tables(
        field_samples=make_labelled_rows()[::-1] + make_labelled_rows()[:900]
    )
    assert collect_sorted_rows(
        job(other_session, reordered_dir)
    ) == collect_sorted_rows(job(spark, folder))


def test_folds_are_grouped_by_plot_and_balanced(spark, folder):
    folds_pdf = assign_folds_by_plot(
        samples.read_usable_samples(spark, folder), 5
    ).toPandas()
    folds_by_plot = (
        folds_pdf.assign(plot=folds_pdf.plot_id.fillna(-1 - folds_pdf.sample_id))
        .groupby("plot")
        .fold_no
    )
    assert len(folds_pdf) == sum(CLASS_SIZES.values())
    assert (folds_by_plot.nunique() == 1).all()
    assert (
        folds_by_plot.first().nunique() == 5
        and np.ptp(folds_by_plot.first().value_counts()) <= 1
    )


def test_balanced_split_assigns_every_sample_to_a_subset(spark, folder):
    usable_df = samples.read_usable_samples(spark, folder)
    split = balanced_split(usable_df, rules=SplitConfig(per_class=203))
    counts = Counter(collect_sorted_rows(split.mark(usable_df), "label", "subset"))
    assert (split.n_train, split.n_test) == (4 * 162, 4 * 41)
    for label, size in CLASS_SIZES.items():
        assert [counts[label, subset] for subset in ("train", "test", "unused")] == [
            162,
            41,
            size - 203,
        ]


def test_empty_class_is_reported(spark, tables):
    input_dir = tables(
        field_samples=[row for row in make_labelled_rows() if row["label"] != "Builtup"]
    )
    assert samples.balanced_sample(spark, input_dir).isEmpty()
    assert ("Builtup", 0, True, 0, False) in collect_sorted_rows(
        samples.max_safe_folds(spark, input_dir)
    )
    assert samples.stratified_folds(spark, input_dir).first().n_folds == 3
    with pytest.raises(TooFewSamplesError, match="Builtup"):
        balanced_split(samples.read_usable_samples(spark, input_dir))


def test_safe_fold_count_raises_below_three_folds():
    assert safe_fold_count({"Barren": 1_000, "Water": 450}) == 4
    with pytest.raises(TooFewSamplesError):
        safe_fold_count({"Barren": 1_000, "Water": 250})
