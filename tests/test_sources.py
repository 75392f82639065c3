import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverloom.errors import MissingInputError, SchemaMismatchError
from coverloom.runtime import SHARED_DIR_CONFIG_KEY, new_scratch_dir
from coverloom.sources.outputs import Output
from coverloom.sources.state import MERGE_FAN_IN, StateTable, compact_releases
from coverloom.sources.tables import read_deliveries, read_table
from tests.support import collect_sorted_rows, scene_pixel


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raster_blocks"):
        read_table(spark, str(tmp_path), "raster_blocks")
    with pytest.raises(MissingInputError, match="scene_pixels"):
        read_deliveries(spark, str(tmp_path / "nowhere"), "scene_pixels")


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda table: table.drop_columns("b8a"), "b8a is missing"),
        (
            lambda table: table.set_column(4, "b1", table["b1"].cast("double")),
            "b1 is double, expected int",
        ),
    ],
)
def test_read_table_rejects_missing_or_mistyped_band(spark, tables, damage, message):
    input_dir = tables(scene_pixels=[scene_pixel(1, 0, 0)])
    pq.write_table(
        damage(pq.read_table(f"{input_dir}/scene_pixels.parquet")),
        f"{input_dir}/scene_pixels.parquet",
    )
    with pytest.raises(SchemaMismatchError, match=message):
        read_table(spark, input_dir, "scene_pixels")


def test_read_table_casts_int32_ids_and_tz_aware_timestamps_to_schema(spark, tables):
    input_dir = tables(
        scene_pixels=[pixel := scene_pixel(1, 0, 0, sensed="2019-12-31 23:30")]
    )
    table = pq.read_table(f"{input_dir}/scene_pixels.parquet")
    table = table.set_column(0, "scene_id", table["scene_id"].cast("int32"))
    table = table.set_column(
        3, "sensed_at", table["sensed_at"].cast(pa.timestamp("us", "UTC"))
    )
    pq.write_table(table, f"{input_dir}/scene_pixels.parquet")
    assert (
        read_table(spark, input_dir, "scene_pixels")
        .filter("scene_id = 1")
        .first()
        .asDict()
        == pixel
    )


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS pairs(key, value)")


def test_releases_append_upsert_and_replace(spark, output_dir):
    output = Output(spark, output_dir)
    with output.replace() as release:
        release.write("pairs", pairs(spark, (1, "a"), (2, "b")))
    with output.append() as release:
        release.write("pairs", pairs(spark, (2, "c")))
    reader = Output(spark, output_dir)
    assert collect_sorted_rows(reader.read("pairs")) == [(1, "a"), (2, "b"), (2, "c")]
    assert collect_sorted_rows(reader.read_latest("pairs", ["key"])) == [
        (1, "a"),
        (2, "c"),
    ]

    with output.replace() as release:
        release.write("pairs", pairs(spark, (3, "d")), partition_by=["key"])
    assert collect_sorted_rows(reader.read("pairs")) == [(3, "d")]


def test_interrupted_write_preserves_previous_output(spark, output_dir):
    output = Output(spark, output_dir)
    with output.replace() as release:
        release.write("pairs", pairs(spark, (1, "a")))
    with pytest.raises(KeyboardInterrupt), output.replace() as release:
        release.write("pairs", pairs(spark, (2, "b")))
        raise KeyboardInterrupt
    assert collect_sorted_rows(output.read("pairs")) == [(1, "a")]
    with output.append() as release:
        release.write("pairs", pairs(spark, (3, "c")))
    assert collect_sorted_rows(output.read("pairs")) == [(1, "a"), (3, "c")]


def test_compaction_keeps_metadata_and_latest_rows_and_requires_all_tables(
    spark, output_dir
):
    output = Output(spark, output_dir)
    for batch_id in range(MERGE_FAN_IN):
        with output.append(batch=batch_id) as release:
            release.write_all(
                log=pairs(spark, (batch_id, "a")),
                latest=pairs(spark, (1, str(batch_id))),
            )
    log = StateTable("log")
    latest = StateTable("latest", unique_by=output.read("latest").columns[:1])
    with pytest.raises(ValueError, match="latest"):
        compact_releases(output, [log])
    compact_releases(output, [log, latest])
    reopened = Output(spark, output_dir)
    assert (
        len(reopened.releases()) == 1 and reopened.notes()["batch"] == MERGE_FAN_IN - 1
    )
    assert collect_sorted_rows(reopened.read("log")) == [
        (batch_id, "a") for batch_id in range(MERGE_FAN_IN)
    ]
    assert collect_sorted_rows(reopened.read("latest")) == [(1, str(MERGE_FAN_IN - 1))]


def test_output_rejects_empty_path_and_unpublished_table(spark, output_dir):
    with pytest.raises(ValueError, match="output path"):
        Output(spark, "")
    with pytest.raises(MissingInputError, match="pairs"):
        Output(spark, output_dir).read("pairs")


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_DIR_CONFIG_KEY, "hdfs://cluster/shared/")
    assert new_scratch_dir(session, "job").startswith("hdfs://cluster/shared/job-")
    assert new_scratch_dir(session, "job") != new_scratch_dir(session, "job")
