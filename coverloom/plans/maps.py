"""Land-cover map jobs: accuracy assessment, class areas, change detection, post-processing, patches and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from coverloom.functions.values import class_code, class_name, is_class_code
from coverloom.operators.bands import pivot_years
from coverloom.operators.change import (
    AFTER,
    BEFORE,
    class_histories,
    gained_cells,
    transition_matrix,
)
from coverloom.operators.distance import compute_distance_to_source
from coverloom.operators.metrics import (
    accuracy,
    estimate_adjusted_areas,
    class_report,
    cross_tabulate,
)
from coverloom.operators.neighbourhood import majority_vote
from coverloom.operators.outlines import trace_patch_rings
from coverloom.operators.patches import find_connected_patches, sieve
from coverloom.operators.sampling import SAMPLE_KEY, deduplicate_samples
from coverloom.runtime import num_partitions_for_rows
from coverloom.sources.geojson import build_feature_collections
from coverloom.sources.outputs import Output
from coverloom.sources.tables import Inputs, read_table
from coverloom.vocabulary import BUILTUP, CELLS_PER_HECTARE, CLASSES, METRE_GRID, WATER

__all__ = [
    "confusion_matrix",
    "classification_report",
    "accuracy_scores",
    "class_area_totals",
    "class_area_estimates",
    "change_matrix",
    "change_trajectories",
    "majority_filter",
    "small_patch_sieve",
    "cover_patches",
    "cover_map_polygons",
    "builtup_growth_patches",
    "distance_to_water",
]

MAP_CELL = ("obs_year", "cx", "cy")
# Approximate per-task row limits when scoring maps: samples are hash-aggregated and cells are sorted.
SAMPLES_PER_TASK = 100_000
CELLS_PER_TASK = 500_000


def read_mapped_cells(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Read the cover map cells that have a valid class code."""
    return read_table(spark, data_dir, "cover_maps").filter(is_class_code("class_code"))


def confusion_matrix(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Cross-tabulate field sample labels against mapped classes for each map year.

    Samples are pre-aggregated per cell within each partition, so a heavily sampled cell does not skew the join.
    Maps compress so well that Spark can mistake many millions of cells for a small table. A full outer join prevents
    it from broadcasting either side, regardless of session config. Shuffled samples and cells are also small in bytes,
    so partitions are sized by row count instead of being coalesced by byte size.
    """
    samples = read_table(spark, data_dir, "field_samples").filter(
        col("label").isin(*CLASSES)
    )
    n_partitions = num_partitions_for_rows(samples, SAMPLES_PER_TASK)
    partitioned = samples.withColumn(
        "share", pmod(F.hash(*SAMPLE_KEY), n_partitions)
    ).repartitionById(n_partitions, "share")
    deduplicated = deduplicate_samples(partitioned, within=["share"])
    sample_counts = deduplicated.groupBy(
        "share", *MAP_CELL, class_code("label").alias("actual")
    ).count()
    mapped = read_mapped_cells(spark, data_dir).selectExpr(
        *MAP_CELL, "class_code AS predicted"
    )
    mapped = mapped.repartition(
        max(n_partitions, num_partitions_for_rows(mapped, CELLS_PER_TASK)), *MAP_CELL
    )
    return cross_tabulate(
        mapped.join(sample_counts.hint("merge"), list(MAP_CELL), "full"),
        ["obs_year"],
        weight="count",
    )


def classification_report(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report precision, recall, F1 and support per class for each map year, with macro and weighted averages."""
    return class_report(confusion_matrix(spark, data_dir), ["obs_year"])


def accuracy_scores(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute accuracy and balanced accuracy against the field samples for each map year."""
    return accuracy(confusion_matrix(spark, data_dir), ["obs_year"])


def class_area_totals(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute the hectares and area share of each class, and of unmapped cells, per district and year."""
    maps = read_table(spark, data_dir, "cover_maps")
    valid_code = when(is_class_code("class_code"), col("class_code")).alias("code")
    totals = maps.groupBy("district_id", "obs_year", valid_code).agg(
        count("*").alias("n_cells")
    )
    return totals.select(
        "district_id",
        "obs_year",
        coalesce(class_name("code"), lit("Unmapped")).alias("class_name"),
        "n_cells",
        (col("n_cells") / CELLS_PER_HECTARE).alias("hectares"),
        (
            col("n_cells")
            / F.sum("n_cells").over(Window.partitionBy("district_id", "obs_year"))
        ).alias("area_share"),
    )


def class_area_estimates(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate error-adjusted class areas per year from the field samples, with a 95% margin of error.

    Cell counts overestimate classes with many false positives. The margin assumes independent samples, so it is too
    narrow when samples are clustered in plots. Years without samples on the map produce no rows.
    """
    cell_counts = (
        read_mapped_cells(spark, data_dir).groupBy("obs_year", "class_code").count()
    )
    mapped_areas = cell_counts.select(
        "obs_year",
        class_name("class_code").alias("predicted"),
        (col("count") / CELLS_PER_HECTARE).alias("hectares"),
    )
    return estimate_adjusted_areas(
        confusion_matrix(spark, data_dir), mapped_areas, ["obs_year"]
    )


def change_matrix(
    spark: SparkSession, data_dir: Inputs, *, before: int = BEFORE, after: int = AFTER
) -> DataFrame:
    """Compute the class transition matrix between two map years for each district."""
    years = {"before": before, "after": after}
    cells = pivot_years(
        read_mapped_cells(spark, data_dir),
        ["cx", "cy"],
        ["class_code", "district_id"],
        years,
    )
    transitions = cells.selectExpr(
        "district_id_after AS district_id",
        "class_code_before AS from_class",
        "class_code_after AS to_class",
    )
    return transition_matrix(transitions, "district_id")


def change_trajectories(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Count cells per class trajectory across all map years, distinguishing persistent change from reversals."""
    return class_histories(read_table(spark, data_dir, "cover_maps"))


def majority_filter(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Remove speckle from the class maps with a 3x3 majority filter."""
    return majority_vote(read_mapped_cells(spark, data_dir), ["obs_year"])


def small_patch_sieve(
    spark: SparkSession, data_dir: Inputs, *, min_cells: int = 10
) -> DataFrame:
    """Enforce a minimum mapping unit (0.1 ha by default) by reassigning smaller patches to the surrounding class."""
    return sieve(read_mapped_cells(spark, data_dir), ["obs_year"], min_cells)


def cover_patches(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find connected patches in the class maps, such as lakes and towns, with their size and perimeter."""
    patches = find_connected_patches(read_mapped_cells(spark, data_dir), ["obs_year"])
    return patches.selectExpr(
        "* EXCEPT (n_edges)", f"n_edges * {METRE_GRID.size} AS perimeter_m"
    )


def cover_map_polygons(
    spark: SparkSession,
    data_dir: Inputs,
    output_dir: str | None = None,
    *,
    sheet_cells: int = 64,
) -> DataFrame:
    """Vectorize class map patches into polygons with holes, export them as GeoJSON, and return their rings.

    The ``label_files`` table has one document per year and square map sheet of side ``sheet_cells``, containing the
    patches anchored in that sheet. The output can be opened in a GIS, or corrected and used as training input.
    """
    patch_key = ["obs_year", "anchor_cx", "anchor_cy"]
    with Output.of_job(spark, output_dir, "map-polygons").replace() as release:
        release.write(
            "rings", trace_patch_rings(read_mapped_cells(spark, data_dir), ["obs_year"])
        )
        ring = expr(
            "struct(ring_no, zip_with(eastings, northings, (x, y) -> array(x, y)) AS positions)"
        )
        sheet_indices = [
            floor(col(axis) / sheet_cells) for axis in ("anchor_cx", "anchor_cy")
        ]
        polygons = (
            release.read("rings")
            .groupBy(*patch_key, "class_code")
            .agg(
                format_string(
                    "cover_%d_%d_%d.geojson", "obs_year", *sheet_indices
                ).alias("file_name"),
                struct(class_name("class_code").alias("class"), *patch_key).alias(
                    "properties"
                ),
                sort_array(collect_list(ring))["positions"].alias("coordinates"),
            )
        )
        release.write(
            "label_files", build_feature_collections(polygons, METRE_GRID.epsg)
        )
    return release.read("rings")


def builtup_growth_patches(
    spark: SparkSession, data_dir: Inputs, *, before: int = BEFORE, after: int = AFTER
) -> DataFrame:
    """Find newly built-up patches, the classes they replaced, and whether they adjoin existing built-up areas."""
    from_class_codes = {
        f"from_{name.lower()}": code
        for code, name in enumerate(CLASSES)
        if code != BUILTUP
    }
    growth = gained_cells(
        read_table(spark, data_dir, "cover_maps"), BUILTUP, before, after
    )
    growth = growth.withColumns(
        {name: col("earlier_code") == code for name, code in from_class_codes.items()}
    )
    patches = find_connected_patches(
        growth, [], diagonal=True, sums=[*from_class_codes, "adjoins"]
    )
    return patches.selectExpr(
        "anchor_cx",
        "anchor_cy",
        "n_cells",
        *from_class_codes,
        "adjoins > 0 AS adjoins_builtup",
    )


def distance_to_water(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Compute a context feature: each cell's shortest-path distance to water, using only cells within the map."""
    cells = read_table(spark, data_dir, "cover_maps").selectExpr(
        *MAP_CELL, f"class_code <=> {WATER} AS is_source"
    )
    return compute_distance_to_source(cells, ["obs_year"]).selectExpr(
        *MAP_CELL, f"steps * {METRE_GRID.size} AS distance_m"
    )
