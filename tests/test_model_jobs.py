"""Tests for the training, classification and clustering jobs on the sample tables, using held-out accuracy."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from coverloom.errors import ResumeConflictError, TooFewSamplesError
from coverloom.functions.spectral import INDICES
from coverloom.learning.classifier import Classifier
from coverloom.learning.convnet import PatchNetwork
from coverloom.operators.scaling import Scaler
from coverloom.plans import (
    classification,
    clusters,
    composites_sql,
    images_sql,
    labels_sql,
    streams,
    training,
)
from coverloom.plans.common_sql import (
    CLASS_NAMES,
    FIVE_INDICES,
    HAS_ALL_BANDS,
    USABLE_SAMPLES,
)
from coverloom.plans.rasters_sql import RASTER_PREPARE
from coverloom.sources.outputs import Output
from coverloom.sources.tables import read_table
from coverloom.vocabulary import BANDS, CLASSES, IMAGE_KEY, IMAGE_PIXEL_KEY
from tests.support import (
    assert_same_rows,
    field_sample,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    sql_value,
)


@pytest.fixture(scope="module")
def usable(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"FROM {USABLE_SAMPLES}").to_pandas()


@pytest.fixture(scope="module")
def model_dir(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("forest"))
    training.forest_train(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def class_maps(spark, data_dir, model_dir):
    return classification.classify_images(spark, data_dir, model_dir=model_dir)


def assert_balanced(samples: pd.DataFrame) -> pd.DataFrame:
    """Assert a class-balanced 80/20 train/test split and return the test rows."""
    min_class_size = samples.label.value_counts().min()
    sizes = samples.groupby(["subset", "label"]).size()
    assert sizes["test"].tolist() == [round(min_class_size / 5)] * 4
    assert sizes["train"].tolist() == [min_class_size - round(min_class_size / 5)] * 4
    return samples[samples.subset == "test"]


def compute_label_agreement(data_dir: str, maps_df) -> float:
    sql = f"""
        SELECT avg((label = {CLASS_NAMES}[class_code + 1])::INT)
        FROM maps JOIN ({labels_sql.POLYGON_RASTERIZE}) USING (cx, cy)
        WHERE classified AND centre_inside AND label IN {CLASS_NAMES}"""
    return sql_value(data_dir, sql, maps=maps_df.toArrow())


def test_forest_is_accurate_saved_and_reproducible(spark, data_dir, model_dir, usable):
    output = Output(spark, model_dir)
    predictions = output.read("predictions").toPandas()
    assert (
        sorted(predictions.sample_id) == sorted(usable.sample_id)
        and predictions.predicted.isin(CLASSES).all()
    )
    test_set = assert_balanced(predictions)
    assert output.read("accuracy").first().accuracy == pytest.approx(
        (test_set.label == test_set.predicted).mean()
    )
    assert output.read("accuracy").first().accuracy >= 0.95
    assert (
        output.read("confusion_matrix").count(),
        output.read("class_report").count(),
    ) == (16, 6)
    assert Classifier.load(output).nodes.where("node = 0").count() == 100
    assert_same_rows(training.forest_train(spark, data_dir), output.read("predictions"))


def test_reloaded_model_makes_identical_predictions(spark, data_dir):
    predictions = training.model_save_reload(spark, data_dir).toPandas()
    n_complete = sql_value(
        data_dir,
        f"SELECT count(DISTINCT sample_id) FROM field_samples WHERE {HAS_ALL_BANDS}",
    )
    assert len(predictions) == n_complete
    assert predictions.agrees.all() and predictions.predicted_after.isin(CLASSES).all()


def test_grid_search_ranks_all_candidates_and_saves_best_model(
    spark, data_dir, output_dir
):
    ranking = (
        training.forest_grid_search(spark, data_dir, output_dir)
        .toPandas()
        .sort_values("score_rank")
    )
    assert ranking.score_rank.tolist() == list(range(1, 25))
    assert (
        ranking.mean_score.is_monotonic_decreasing and ranking.mean_score.min() >= 0.93
    )
    output = Output(spark, output_dir)
    assert output.read("fold_scores").count() == 24 * 3
    assert (
        ranking.iloc[0, :4].to_dict().items()
        <= Classifier.load(output).parameters.items()
    )
    assert output.read("accuracy").first().accuracy >= 0.95


def test_feature_importances_are_exported_in_descending_order(
    spark, data_dir, output_dir
):
    ranking = (
        training.feature_importance_export(spark, data_dir, output_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert ranking.sort_values("feature_no").feature.tolist() == [*BANDS, *INDICES]
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    (csv_path,) = Path(output_dir).rglob("*.csv")
    csv_rows = [
        (row["Feature"], float(row["Importance"]))
        for row in csv.DictReader(csv_path.read_text().splitlines())
    ]
    assert csv_rows == list(zip(ranking.feature, ranking.importance))


def test_training_from_label_files(spark, data_dir, output_dir):
    matrix = training.train_from_label_files(spark, data_dir, output_dir).toPandas()
    output = Output(spark, output_dir)
    samples = output.read("samples").toPandas()
    assert len(matrix) == 16 and matrix.n_test.sum() == len(assert_balanced(samples))
    assert (
        dict(zip(matrix.actual, matrix.n_samples))
        == samples.label.value_counts().to_dict()
    )
    assert (
        matrix.n_test[matrix.actual == matrix.predicted].sum()
        >= 0.9 * matrix.n_test.sum()
    )
    assert Classifier.load(output).features == BANDS + INDICES
    assert (
        output.read("importances").count() == 17
        and not output.read("quarantine").isEmpty()
    )


def test_boosted_trees_and_forest_use_same_train_test_split(
    spark, data_dir, output_dir
):
    result_df = training.boosted_trees_train(spark, data_dir, output_dir)
    test_set = assert_balanced(result_df.toPandas())
    output = Output(spark, output_dir)
    for model_name, saved_accuracy in collect_sorted_rows(
        output.read("accuracy"), "model", "accuracy"
    ):
        assert (
            0.92
            <= saved_accuracy
            == pytest.approx((test_set.label == test_set[f"{model_name}_class"]).mean())
        )
    rescored_df = Classifier.load(output).name_classes(
        training.read_usable_samples(spark, data_dir), "boosted_class"
    )
    assert collect_sorted_rows(
        rescored_df, "sample_id", "boosted_class"
    ) == collect_sorted_rows(result_df, "sample_id", "boosted_class")


def test_texture_features_are_computed_from_full_image(spark, data_dir, output_dir):
    result_df = training.forest_with_texture(spark, data_dir, output_dir)
    expected_sql = f"""
        SELECT site_id, obs_year, cx, cy, label, b8_std
        FROM ({labels_sql.TRAINING_SAMPLE_EXTRACT}) NATURAL JOIN ({images_sql.FOCAL_TEXTURE})
        WHERE label IN {CLASS_NAMES}"""
    assert_same_rows(
        result_df.select(result_df.columns[:6]), run_sql(data_dir, expected_sql)
    )
    test_set = assert_balanced(result_df.toPandas())
    assert (
        min(
            (test_set.label == test_set[name]).mean()
            for name in ("plain_class", "texture_class")
        )
        >= 0.92
    )
    assert Classifier.load(Output(spark, output_dir)).features[-3:] == (
        "b8_mean",
        "b8_std",
        "b8_range",
    )
    joined_df = classification.classify_images(
        spark, data_dir, model_dir=output_dir
    ).join(result_df, list(IMAGE_PIXEL_KEY))
    assert collect_sorted_rows(
        joined_df.selectExpr("class_name = texture_class").distinct()
    ) == [(True,)]


def test_forest_generalizes_to_other_years(spark, data_dir, output_dir, usable):
    predictions = training.forest_year_transfer(spark, data_dir, output_dir).toPandas()
    assert sorted(predictions.sample_id) == sorted(
        usable.sample_id[usable.obs_year != 2019]
    )
    is_correct = predictions.label == predictions.predicted
    assert is_correct.mean() >= 0.93
    accuracy_by_year = dict(
        collect_sorted_rows(
            Output(spark, output_dir).read("accuracy"), "obs_year", "accuracy"
        )
    )
    assert accuracy_by_year == pytest.approx(
        is_correct.groupby(predictions.obs_year).mean().to_dict()
    )


def test_cross_validation_groups_folds_by_plot(spark, data_dir, output_dir, usable):
    predictions = training.forest_plot_cross_validation(
        spark, data_dir, output_dir
    ).toPandas()
    assert sorted(predictions.sample_id) == sorted(usable.sample_id)
    assert (predictions.groupby("plot_id").fold_no.nunique() == 1).all()
    is_correct = predictions.label == predictions.predicted
    assert 0.93 <= is_correct.mean() < 1
    assert (
        predictions.label_probability.between(0, 1).all()
        and is_correct[predictions.label_probability > 0.5].all()
    )
    assert Output(spark, output_dir).read("accuracy").count() == 5


@pytest.mark.parametrize(
    "job",
    [
        training.forest_train,
        training.forest_year_transfer,
        training.forest_plot_cross_validation,
    ],
)
def test_training_raises_on_too_few_samples(spark, tables, job):
    with pytest.raises(TooFewSamplesError):
        job(spark, tables(field_samples=[field_sample(1, "Water", obs_year=2024)]))


def test_every_pixel_with_all_bands_is_classified(
    spark, data_dir, class_maps, output_dir
):
    expected_sql = f"SELECT site_id, obs_year, cx, cy, coalesce({HAS_ALL_BANDS}, false) AS classified FROM image_pixels"
    assert_same_rows(
        class_maps.select(*IMAGE_PIXEL_KEY, "classified"),
        run_sql(data_dir, expected_sql),
    )
    assert set(collect_sorted_rows(class_maps, "class_code", "class_name")) == {
        (None, None),
        *enumerate(CLASSES),
    }
    assert compute_label_agreement(data_dir, class_maps) >= 0.9

    assert_same_rows(
        classification.classify_images(spark, data_dir, output_dir), class_maps
    )
    header = Output(spark, output_dir).read("maps_headers").first()
    assert (header.epsg, header.class_names) == (32643, list(CLASSES))


def test_streaming_classification_matches_batch(
    spark, data_dir, model_dir, class_maps, output_dir
):
    for _ in range(2):
        streamed_df = streams.stream_classify_pixels(
            spark, data_dir, output_dir, model_dir=model_dir
        )
        assert_same_rows(streamed_df, class_maps.drop("class_name"))


def test_resume_preserves_model_and_completed_maps(
    spark, data_dir, model_dir, class_maps, output_dir
):
    classification.classify_pending_images(
        Output(spark, output_dir), data_dir, stop_at_year=2024
    )
    first_run_mtimes = get_file_mtimes(output_dir)
    summary_df = classification.resume_classification(spark, data_dir, output_dir)
    count_exprs = ", ".join(
        f"count(*) FILTER (class_name = '{name}') AS n_{name.lower()}"
        for name in CLASSES
    )
    expected_sql = f"""
        SELECT site_id, obs_year, if(obs_year < 2024, 1, 2) AS run_no, count(*) AS n_pixels,
               count(*) FILTER (NOT classified) AS n_unclassified, {count_exprs}
        FROM maps GROUP BY ALL"""
    assert_same_rows(
        summary_df, run_sql(data_dir, expected_sql, maps=class_maps.toArrow())
    )
    assert first_run_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert (
        get_file_mtimes(f"{output_dir}/classifier").items() <= first_run_mtimes.items()
    )

    assert_same_rows(
        classification.classify_resume(spark, data_dir, model_dir=model_dir), summary_df
    )
    with pytest.raises(ResumeConflictError):
        classification.resume_classification(
            spark, data_dir, output_dir, model_dir=model_dir
        )


def test_change_matrix_is_consistent_with_class_maps(
    spark, data_dir, model_dir, class_maps
):
    expected_sql = f"""
        SELECT site_id, from_class, to_class, count(*) AS n_compared,
               count(*) FILTER (a.class_name = from_class AND b.class_name = to_class) AS n_cells
        FROM maps a JOIN maps b USING (site_id, cx, cy),
             unnest({CLASS_NAMES}) f(from_class), unnest({CLASS_NAMES}) t(to_class)
        WHERE a.obs_year = 2019 AND b.obs_year = 2024 AND a.classified AND b.classified GROUP BY ALL"""
    matrix_df = classification.classified_change(spark, data_dir, model_dir=model_dir)
    assert_same_rows(
        matrix_df, run_sql(data_dir, expected_sql, maps=class_maps.toArrow())
    )
    transitions = matrix_df.toPandas()
    assert (
        0.75
        <= transitions.n_cells[transitions.from_class == transitions.to_class].sum()
        / transitions.n_cells.sum()
        <= 0.995
    )


def test_maps_from_raw_scenes_agree_with_spectral_indices(
    spark, data_dir, model_dir, output_dir
):
    maps_df = classification.scenes_to_cover_map(
        spark, data_dir, output_dir, model_dir=model_dir
    )
    expected_sql = f"""
        SELECT area_id, obs_year, gx, gy, (b8 - b4) / nullif(b8 + b4, 0) AS ndvi,
               (b3 - b11) / nullif(b3 + b11, 0) AS mndwi, coalesce({HAS_ALL_BANDS}, false) AS classified
        FROM ({composites_sql.YEARLY_COMPOSITE_EXPORT})"""
    assert_same_rows(maps_df.drop("class_code"), run_sql(data_dir, expected_sql))
    cells = maps_df.where("classified").toPandas()
    assert (cells.class_code[cells.ndvi > 0.6] == 2).mean() >= 0.9
    assert (cells.class_code[cells.mndwi > 0.4] == 3).mean() >= 0.9
    metadata = Output(spark, output_dir).notes()
    assert (
        metadata["model_location"].startswith(model_dir)
        and metadata["rules"]["max_cloudy_pct"] == 2
    )


def test_maps_from_raster_tiles_agree_with_spectral_indices(
    spark, data_dir, model_dir, output_dir
):
    maps_df = classification.rasters_to_cover_map(
        spark, data_dir, output_dir, model_dir=model_dir
    )
    prepared = run_sql(
        data_dir,
        f"""SELECT layer_id, cx, cy, coalesce({HAS_ALL_BANDS}, false) AS classified, {FIVE_INDICES}
            FROM ({RASTER_PREPARE})""",
    )
    assert_same_rows(
        maps_df.drop("class_code", "class_name"), prepared.drop_columns(list(INDICES))
    )
    cells = maps_df.where("classified").toPandas().merge(prepared.to_pandas())
    assert (cells.class_name[cells.ndvi > 0.6] == "Vegetation").mean() >= 0.9
    assert (cells.class_name[cells.mndwi > 0.4] == "Water").mean() >= 0.9
    assert Output(spark, output_dir).read("maps_headers").count() == len(
        prepared["layer_id"].unique()
    )


def test_patch_network_is_accurate_and_reloadable(
    spark, data_dir, class_maps, output_dir
):
    maps_df = classification.patch_network_classify(spark, data_dir, output_dir)
    output = Output(spark, output_dir)
    assert_same_rows(
        maps_df.select(*IMAGE_PIXEL_KEY), class_maps.select(*IMAGE_PIXEL_KEY)
    )
    assert maps_df.where("classified").count() > class_maps.where("classified").count()
    assert output.read("accuracy").first().accuracy >= 0.92
    assert compute_label_agreement(data_dir, maps_df) >= 0.9

    scaled_df = Scaler.from_table(output.read("scaling")).apply(
        read_table(spark, data_dir, "image_pixels")
    )
    rescored_df = PatchNetwork.from_table(output.read("network")).classify(
        scaled_df, IMAGE_KEY
    )
    assert_same_rows(rescored_df, maps_df.select(rescored_df.columns), 1e-6)


def assert_converged(members: pd.DataFrame, cluster_col: str, n_clusters: int) -> float:
    """Check cluster numbering and convergence, and return the within-cluster sum of squares."""
    centroids = members.groupby(cluster_col)[list(BANDS)].mean()
    assert (
        centroids.index.tolist() == list(range(n_clusters))
        and centroids.b8.is_monotonic_increasing
    )
    squared_distances = (
        (members[list(BANDS)].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == members[cluster_col]).mean() >= 0.98
    return squared_distances[np.arange(len(members)), members[cluster_col]].sum()


@pytest.fixture
def rerun_elsewhere(spark, data_dir, tmp_path):
    """Rerun a job with a different shuffle partition count and its input reversed and split into three files."""

    def rerun(job, table_name: str):
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")[::-1]
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(rows[part::3], table_dir / f"{part}.parquet")
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "13")
        return job(session, str(tmp_path))

    return rerun


def test_clusters_are_compact_and_reproducible(
    spark, data_dir, output_dir, rerun_elsewhere
):
    result_df = clusters.spectral_clusters(spark, data_dir, output_dir)
    pixels = run_sql(data_dir, f"FROM image_pixels WHERE {HAS_ALL_BANDS}").to_pandas()
    members = pixels.merge(result_df.toPandas(), validate="1:1")
    assert len(members) == len(pixels) == result_df.count()
    assert (
        assert_converged(members, "cluster_no", 8)
        <= 0.25 * len(pixels) * pixels[list(BANDS)].var(ddof=0).sum()
    )
    sizes = dict(
        collect_sorted_rows(
            Output(spark, output_dir).read("clusters"), "cluster_no", "n_members"
        )
    )
    assert sizes == members.cluster_no.value_counts().to_dict()
    assert_same_rows(
        rerun_elsewhere(clusters.spectral_clusters, "image_pixels"), result_df
    )


def test_each_class_splits_into_two_subclasses(
    spark, data_dir, output_dir, usable, rerun_elsewhere
):
    result_df = clusters.class_refinement(spark, data_dir, output_dir)
    assert_same_rows(
        rerun_elsewhere(clusters.class_refinement, "field_samples"), result_df
    )
    members = usable.merge(result_df.toPandas(), validate="1:1")
    assert len(members) == len(usable)
    for _, class_members in members.groupby("label"):
        assert_converged(class_members, "subclass_no", 2)
    assert Output(spark, output_dir).read("subclasses").count() == 8
