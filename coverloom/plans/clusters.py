"""Jobs for unsupervised clustering of spectra, as a starting point for finer-grained classes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverloom.functions.values import is_complete
from coverloom.learning.clustering import ClusterSettings, fit_clusters
from coverloom.plans.samples import read_usable_samples
from coverloom.runtime import checkpoint, run_in_parallel, union_all
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table
from coverloom.vocabulary import BANDS, CLASSES, IMAGE_PIXEL_KEY

__all__ = ["spectral_clusters", "class_refinement"]


def spectral_clusters(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_clusters: int = 8,
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Cluster the spectra of all pixels with no missing bands, and save each cluster's size and mean spectrum."""
    pixels = read_table(spark, data_dir, "image_pixels").filter(is_complete())
    model = fit_clusters(pixels, n_clusters, settings)
    with Output.of_job(spark, output_dir, "clusters").replace() as release:
        release.write("clusters", model.summary)
    return model.assign(pixels, "cluster_no").select(*IMAGE_PIXEL_KEY, "cluster_no")


def class_refinement(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    n_subclasses: int = 2,
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Cluster each class's samples into spectral subclasses, such as crops and woodland, and save their centroids."""
    samples = checkpoint(
        read_usable_samples(spark, data_dir).select("sample_id", "label", *BANDS)
    )
    class_dfs = [samples.filter(col("label") == label) for label in CLASSES]
    models = run_in_parallel(
        spark, [partial(fit_clusters, df, n_subclasses, settings) for df in class_dfs]
    )
    summaries = [
        model.summary.selectExpr(
            f"'{label}' AS label", "cluster_no AS subclass_no", "* EXCEPT (cluster_no)"
        )
        for label, model in zip(CLASSES, models)
    ]
    with Output.of_job(spark, output_dir, "subclasses").replace() as release:
        release.write("subclasses", union_all(summaries))
    return union_all(
        model.assign(df, "subclass_no") for df, model in zip(class_dfs, models)
    ).drop(*BANDS)
