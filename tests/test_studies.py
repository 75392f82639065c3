"""End-to-end tests for study pipelines and for jobs that consume the output of upstream jobs."""

from datetime import datetime

import numpy as np
import pytest

from coverloom.errors import (
    ImageTooLargeError,
    SchemaMismatchError,
    UnsupportedCrsError,
)
from coverloom.learning.classifier import Classifier
from coverloom.learning.forest import ForestSettings
from coverloom.learning.tuning import SearchGrid
from coverloom.plans import classification, composites, images, maps, rasters, studies
from coverloom.plans.training import OUTLINE_FEATURES
from coverloom.sources.outputs import Output
from coverloom.vocabulary import CLASSES
from tests.support import (
    area,
    box,
    field_sample,
    get_file_mtimes,
    image_pixel,
    label_file,
    raster,
    collect_sorted_rows,
    scene,
    scene_pixel,
    score,
    write_rasters,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=3)


def make_stripe_labels(
    file_id: int, class_names, uploaded_at: str = "2024-01-01"
) -> dict:
    """Build a label file of adjacent 4x8-cell stripes, one per class name. None leaves a stripe unlabelled."""
    features = [
        {
            "properties": {"class": class_name},
            "geometry": {
                "type": "Polygon",
                "coordinates": [box(40 * i + 1, 1, 40 * i + 39, 79)],
            },
        }
        for i, class_name in enumerate(class_names)
    ]
    geojson = {"crs": {"properties": {"name": "EPSG::32643"}}, "features": features}
    return label_file(file_id, geojson) | {
        "uploaded_at": datetime.fromisoformat(uploaded_at)
    }


def test_chained_jobs_build_change_matrix_from_raster_blocks_and_label_files(
    spark, tmp_path, tables
):
    # Four labelled stripes, plus an adjacent fifth that changes from vegetation to built-up except for one pixel.
    before = np.tile(np.repeat([0.1, 0.2, 0.3, 0.4, 0.3], 4), (12, 8, 1))
    after = np.tile(np.repeat([0.1, 0.2, 0.3, 0.4, 0.2], 4), (12, 8, 1))
    after[:, 3, 18] = 0.4
    files = [
        raster(1, before, x0=0.0, y0=80.0, obs_year=2019),
        raster(2, after, x0=0.0, y0=80.0, obs_year=2024, layer_id=2),
        raster(3, before[:1], band_names=["QA"]),
        raster(4, before, epsg=27700),
        raster(5, before * np.nan),
    ]
    merged_dir = str(tmp_path / "merged")
    study_dir = str(tmp_path / "study")
    rasters.mixed_rasters_to_images(
        spark, write_rasters(tmp_path / "downloads", *files), merged_dir
    )
    rejection_reasons = collect_sorted_rows(
        Output(spark, merged_dir).read("refused"), "raster_id", "reason"
    )
    assert rejection_reasons == [
        (3, "no_known_band"),
        (4, "unsupported_crs"),
        (5, "no_valid_cell"),
    ]

    grid = SearchGrid(n_trees=(2, 4), max_depth=(0, 1), min_split=(2,), min_leaf=(1,))
    input_dirs = [merged_dir, tables(label_files=[make_stripe_labels(1, CLASSES)])]
    pixels_df = studies.labels_to_change_maps(spark, input_dirs, study_dir, grid=grid)
    assert collect_sorted_rows(pixels_df.where("class_code != smoothed_code")) == [
        (2, 2024, 18, 4, True, 3, 1, None)
    ]
    assert Output(spark, study_dir).read("fold_scores").count() == 4 * 3
    assert (
        collect_sorted_rows(
            Output(spark, study_dir).read("class_counts"), "n_samples", "max_folds"
        )
        == [(64, 0)] * 4
    )
    model = Classifier.load(Output(spark, study_dir))
    assert (model.features, model.parameters["max_depth"]) == (OUTLINE_FEATURES, 0)

    changes_df = maps.change_matrix(spark, study_dir).where(
        "from_class != to_class AND n_cells > 0"
    )
    transitions = collect_sorted_rows(changes_df, "from_class", "to_class", "n_cells")
    assert transitions == [("Vegetation", "Builtup", 31), ("Vegetation", "Water", 1)]


def test_study_on_sample_data_is_accurate_and_counts_reconcile(
    spark, data_dir, output_dir
):
    grid = SearchGrid(n_trees=(20,), max_depth=(0, 10), min_split=(2,), min_leaf=(1,))
    pixels_pdf = studies.labels_to_change_maps(
        spark, data_dir, output_dir, grid=grid
    ).toPandas()
    output = Output(spark, output_dir)
    assert output.read("accuracy").first().accuracy >= 0.93
    assert (
        len(pixels_pdf)
        == spark.read.parquet(f"{data_dir}/image_pixels.parquet").count()
    )
    assert (pixels_pdf.classified == pixels_pdf.smoothed_code.notna()).all()
    yearly_pdfs = [
        pixels_pdf[pixels_pdf.classified & (pixels_pdf.obs_year == year)]
        for year in (2024, 2019)
    ]
    joined_pdf = yearly_pdfs[0].merge(
        yearly_pdfs[1], on=["site_id", "cx", "cy"], suffixes=("", "_before")
    )
    assert (joined_pdf.from_code == joined_pdf.smoothed_code_before).all()
    assert (
        len(joined_pdf)
        == pixels_pdf.from_code.count()
        == output.read("change_matrix").toPandas().n_cells.sum()
    )


def test_label_changes_create_new_model_versions(spark, tables, output_dir):
    pixels = [image_pixel(x, y, 0.1 * (1 + x // 4)) for x, y in np.ndindex(16, 8)]
    early_labels = make_stripe_labels(1, CLASSES[:3])
    late_labels = make_stripe_labels(2, [None, None, None, "Water"], "2024-07-01")
    input_dir = tables(image_pixels=pixels, label_files=[early_labels, late_labels])
    output = Output(spark, output_dir)
    for _ in range(2):
        predictions_df = studies.retrain_on_new_labels(
            spark, input_dir, output_dir, settings=SMALL_FOREST_SETTINGS
        )
        assert collect_sorted_rows(predictions_df) == [
            (1, 2019, x, y, True, None, x // 4) for x, y in np.ndindex(16, 8)
        ]
        assert [
            "Water" in version.notes.get("refused", "") for version in output.releases()
        ] == [True, False]

    mtimes_before = get_file_mtimes(output_dir)
    tables(
        label_files=[
            make_stripe_labels(1, ["Builtup", "Barren", "Vegetation"]),
            late_labels,
        ]
    )
    versions_df = studies.publish_model_version(
        spark, input_dir, output_dir, settings=SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_rows(versions_df, "version", "accuracy") == [
        (1, None),
        (2, 1),
        (3, 1),
    ]
    transitions_df = (
        studies.get_current_version(output)
        .read("moves")
        .where("from_class != to_class AND n_pixels > 0")
    )
    assert collect_sorted_rows(transitions_df) == [
        (1, 2019, "Barren", "Builtup", 32),
        (1, 2019, "Builtup", "Barren", 32),
    ]
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()


def test_rerun_retrains_on_corrected_samples(spark, tables, output_dir):
    for class_names in (CLASSES, CLASSES[::-1]):
        samples = [
            field_sample(i, class_names[i % 4], 0.1 * (1 + i % 4)) for i in range(60)
        ]
        input_dir = tables(field_samples=samples, image_pixels=[image_pixel(0, 0, 0.1)])
        assert collect_sorted_rows(
            classification.classify_images(spark, input_dir, output_dir), "class_name"
        ) == [(class_names[0],)]


def test_archive_to_utm_images_output_is_readable_by_downstream_jobs(
    spark, tables, output_dir
):
    pixels = [
        scene_pixel(1, 750_000 + x, 200_000 + y, 1234) for x, y in np.ndindex(4, 4)
    ]
    input_dir = tables(
        scenes=[scene(1, footprint=box(74.9, 19.9, 75.1, 20.1))],
        scene_pixels=[*pixels, scene_pixel(2, 0, 0)],
        cloud_scores=map(score, pixels),
        study_areas=[area(7, box(75, 20, 75.01, 20.01))],
    )
    n_cells = (
        composites.archive_to_utm_images(spark, input_dir, output_dir)
        .where("b1 = 0.1234")
        .count()
    )
    assert (
        collect_sorted_rows(
            images.valid_pixel_mask(spark, output_dir), "site_id", "is_valid"
        )
        == [(7, True)] * n_cells
        != []
    )
    assert collect_sorted_rows(
        Output(spark, f"{output_dir}/scenes").read("quarantine"), "reason"
    ) == [("unknown_scene",)]
    assert (
        composites.median_composite(spark, [f"{output_dir}/scenes", input_dir]).count()
        == 16
    )

    with pytest.raises(UnsupportedCrsError):
        composites.archive_to_utm_images(
            spark, input_dir, output_dir, target_epsg=27700
        )
    with pytest.raises(ImageTooLargeError):
        composites.archive_to_utm_images(spark, input_dir, output_dir, max_pixels=3)
    composites.archive_to_utm_images(spark, input_dir, output_dir, target_epsg=3857)
    with pytest.raises(SchemaMismatchError, match="metre grid"):
        images.valid_pixel_mask(spark, output_dir)


def test_resampled_rasters_are_written_with_updated_grid(spark, tmp_path, output_dir):
    cells_df = rasters.raster_resample_bilinear(
        spark, write_rasters(tmp_path, raster(1, np.ones((1, 5, 4)))), output_dir
    )
    assert collect_sorted_rows(cells_df, "px_row", "px_col") == list(np.ndindex(3, 3))
    headers_df = Output(spark, output_dir).read("headers")
    assert collect_sorted_rows(
        headers_df, "epsg", "x0", "res_x", "res_y", "width", "height"
    ) == [(32643, 500_000, 15, 15, 3, 3)]
