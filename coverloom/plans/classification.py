"""Jobs that classify imagery into land-cover maps."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverloom.functions.spectral import unclipped_index
from coverloom.functions.values import class_code, class_name, is_complete
from coverloom.learning.classifier import Classifier, classify_pixels
from coverloom.learning.convnet import NetworkSettings, PatchNetwork, labelled_patches
from coverloom.learning.evaluation import evaluation_tables
from coverloom.operators.bands import pivot_years
from coverloom.operators.change import AFTER, BEFORE
from coverloom.operators.joins import LookupTable
from coverloom.operators.metrics import cross_tabulate
from coverloom.operators.sampling import SplitConfig, balanced_split
from coverloom.operators.scaling import Scaler
from coverloom.operators.scenes import SceneCriteria
from coverloom.plans.composites import (
    ARCHIVE_TABLES,
    AREA_IMAGE_KEY,
    COMPOSITES,
    build_clamped_composites,
)
from coverloom.plans.labels import training_samples
from coverloom.plans.rasters import raster_prepare
from coverloom.plans.training import PIXEL_SAMPLE_KEY, train_on_field_samples
from coverloom.runtime import checkpoint, run_in_parallel, ensure_min_parallelism
from coverloom.sources.images import MAX_PIXELS, ImageSet, ResumableExport
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table, read_tables
from coverloom.vocabulary import (
    BANDS,
    CLASSES,
    DEGREE_GRID,
    IMAGE_KEY,
    IMAGE_PIXEL_KEY,
    METRE_GRID,
)

__all__ = [
    "classify_images",
    "resume_classification",
    "classify_resume",
    "scenes_to_cover_map",
    "rasters_to_cover_map",
    "classified_change",
    "patch_network_classify",
]

CLASS_MAPS = ImageSet(
    "maps", IMAGE_KEY, METRE_GRID, ["class_code"], CLASSES, folders=["obs_year"]
)
AREA_MAPS = ImageSet(
    "maps",
    AREA_IMAGE_KEY,
    DEGREE_GRID,
    ["class_code"],
    CLASSES,
    folders=AREA_IMAGE_KEY,
    regroup=True,
)
LAYER_MAPS = ImageSet("maps", ["layer_id"], METRE_GRID, ["class_code"], CLASSES)


def fresh_model(output: Output, data_dir: Inputs, model_dir: str | None) -> Classifier:
    """Load the model from ``model_dir`` if given; otherwise train one and save it to ``<output>/classifier``."""
    model_store = Output(output.spark, model_dir or f"{output.path}/classifier")
    if model_dir is None:
        model = train_on_field_samples(output.spark, data_dir)
        with model_store.replace() as release:
            model.save(release)
    return Classifier.load(model_store)


def get_pinned_model(
    output: Output, data_dir: Inputs, model_dir: str | None
) -> Classifier:
    """Like ``fresh_model``, but default to the output's saved model, since a resumed job must use the same one."""
    model_store = Output(output.spark, f"{output.path}/classifier")
    return fresh_model(
        output,
        data_dir,
        model_dir or (model_store.path if Classifier.is_stored(model_store) else None),
    )


def classify_images(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    positive_only: bool = False,
) -> DataFrame:
    """Classify every pixel with the saved random forest and write one land-cover map per image.

    Without ``model_dir``, each run first trains a new model on the field samples.
    """
    pixels = ensure_min_parallelism(read_table(spark, data_dir, "image_pixels"))
    output = Output.of_job(spark, output_dir, "class-maps")
    model = fresh_model(output, data_dir, model_dir)
    with output.replace(model_location=model.location) as release:
        maps = CLASS_MAPS.write(
            release,
            classify_pixels(pixels, model, positive_only, IMAGE_KEY).drop(*BANDS),
        )
    return maps.withColumn("class_name", class_name("class_code", model.classes))


def classify_pending_images(
    output: Output,
    data_dir: Inputs,
    model_dir: str | None = None,
    stop_at_year: int | None = None,
) -> ResumableExport:
    """Classify images with no map in ``output``, one year at a time, up to ``stop_at_year`` (exclusive)."""
    pixels = read_table(output.spark, data_dir, "image_pixels")
    model = get_pinned_model(output, data_dir, model_dir)
    export = ResumableExport(
        output,
        CLASS_MAPS,
        pixels.select(*IMAGE_KEY).distinct(),
        {"model": model.location},
    )
    for batch in export.pending():
        if stop_at_year is not None and batch.year >= stop_at_year:
            break
        year_pixels = ensure_min_parallelism(
            pixels.filter(col("obs_year") == batch.year)
        )
        pending_pixels = LookupTable.of(batch.images).join(
            year_pixels, IMAGE_KEY, "semi", spread_by=["cx", "cy"]
        )
        export.stage(
            batch, classify_pixels(pending_pixels, model, image=IMAGE_KEY).drop(*BANDS)
        ).publish()
    return export


def resume_classification(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the remaining images with the same model and return per-class pixel counts for all maps."""
    export = classify_pending_images(
        Output.of_job(spark, output_dir, "class-maps"), data_dir, model_dir
    )
    return export.summarise(
        "count(*) AS n_pixels",
        "count_if(class_code IS NULL) AS n_unclassified",
        *[
            f"count_if(class_code = {code}) AS n_{label.lower()}"
            for code, label in enumerate(CLASSES)
        ],
    )


def classify_resume(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    stop_at_year: int = AFTER,
) -> DataFrame:
    """Simulate a restart: classify the years before ``stop_at_year``, then resume with the remaining years."""
    output = Output.of_job(spark, output_dir, "class-maps")
    classify_pending_images(output, data_dir, model_dir, stop_at_year)
    return resume_classification(spark, data_dir, output.path, model_dir=model_dir)


def scenes_to_cover_map(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SceneCriteria = SceneCriteria(),
    model_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from raw scenes to one land-cover map per study area and year."""
    tables = read_tables(spark, data_dir, *ARCHIVE_TABLES, "study_areas")
    output = Output.of_job(spark, output_dir, "area-maps")
    with output.replace(rules=asdict(rules)) as release:
        composites, model = run_in_parallel(
            spark,
            [
                lambda: COMPOSITES.write(
                    release, build_clamped_composites(*tables, rules), MAX_PIXELS
                ),
                lambda: fresh_model(output, data_dir, model_dir),
            ],
        )
        release.notes.update(
            model_location=model.location, model_parameters=model.parameters
        )
        maps = classify_pixels(ensure_min_parallelism(composites), model).select(
            *AREA_IMAGE_KEY,
            "gx",
            "gy",
            unclipped_index("ndvi"),
            unclipped_index("mndwi"),
            "classified",
            "class_code",
        )
        return AREA_MAPS.write(release, maps)


def rasters_to_cover_map(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from downloaded rasters to one land-cover map per layer on the metre grid.

    The prepared images and the list of rejected files are saved to ``<output>/prepared``.
    """
    output = Output.of_job(spark, output_dir, "layer-maps")
    prepared_output = Output(spark, f"{output.path}/prepared")
    steps = [
        partial(fresh_model, output, data_dir, model_dir),
        partial(raster_prepare, spark, data_dir, prepared_output.path),
    ]
    model, _ = run_in_parallel(spark, steps)
    with output.replace(model_location=model.location) as release:
        predictions = classify_pixels(
            prepared_output.read("images"), model, image=["layer_id"]
        )
        maps = LAYER_MAPS.write(release, predictions.drop(*BANDS))
    return maps.drop("obs_year").withColumn(
        "class_name", class_name("class_code", model.classes)
    )


def classified_change(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    before: int = BEFORE,
    after: int = AFTER,
) -> DataFrame:
    """Classify two years with the same model, write the change map, and count class transitions per site."""
    pixels = read_table(spark, data_dir, "image_pixels").filter(
        col("obs_year").isin(before, after)
    )
    model = (
        Classifier.load(Output(spark, model_dir))
        if model_dir
        else train_on_field_samples(spark, data_dir)
    )
    predictions = classify_pixels(
        ensure_min_parallelism(pixels), model, image=IMAGE_KEY
    ).filter(is_complete())
    cells = pivot_years(
        predictions,
        ["site_id", "cx", "cy"],
        ["class_code"],
        {"before": before, "after": after},
    )
    change_maps = ImageSet(
        "change_maps",
        ["site_id"],
        METRE_GRID,
        cells.columns[-2:],
        model.classes,
        regroup=True,
    )
    with Output.of_job(spark, output_dir, "change-maps").replace(
        before=before, after=after
    ) as release:
        maps = change_maps.write(release, cells)
    transitions = maps.selectExpr(
        "site_id", "class_code_before AS from_class", "class_code_after AS to_class"
    )
    matrix = cross_tabulate(
        transitions, ["site_id"], "from_class", "to_class", "n_cells", model.classes
    )
    return matrix.selectExpr(
        "* EXCEPT (n_cells)",
        "sum(n_cells) OVER (PARTITION BY site_id) AS n_compared",
        "n_cells",
    )


def patch_network_classify(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    rules: SplitConfig = SplitConfig(),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train a convolutional network on labelled patches and classify each pixel from its neighbourhood.

    Training uses a balanced sample of at most ``rules.per_class`` labelled pixels per class. Unlike the random
    forest, the network also classifies pixels with missing bands, provided their patch has at least one value.
    The weights, scaler parameters and test set metrics are saved with the maps.
    """
    pixels, polygons = read_tables(spark, data_dir, "image_pixels", "label_polygons")
    samples = checkpoint(
        training_samples(pixels, polygons.filter(col("label").isin(*CLASSES)))
    )
    split = balanced_split(samples, PIXEL_SAMPLE_KEY, rules)
    scaler = Scaler.fit(split.train, BANDS)
    scaled_pixels = scaler.apply(pixels)
    patches = labelled_patches(
        scaled_pixels, split.train.withColumn("code", class_code("label")), IMAGE_KEY
    )
    network = PatchNetwork.fit(patches, split.n_train, settings)

    output = Output.of_job(spark, output_dir, "network-maps")
    with output.replace(rules=asdict(rules), settings=asdict(settings)) as release:
        maps = CLASS_MAPS.write(release, network.classify(scaled_pixels, IMAGE_KEY))
        test_df = LookupTable.of_size(
            split.test.select(*PIXEL_SAMPLE_KEY), split.n_test
        ).join(maps, IMAGE_PIXEL_KEY)
        metrics = evaluation_tables(
            test_df.withColumn("predicted", class_name("class_code"))
        )
        release.write_all(
            network=network.to_table(spark), scaling=scaler.to_table(spark), **metrics
        )
    return maps.select(
        *IMAGE_PIXEL_KEY,
        col("class_code").isNotNull().alias("classified"),
        "class_code",
        class_name("class_code").alias("class_name"),
        "confidence",
    )
