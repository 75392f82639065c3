import json

import numpy as np
import pytest

from coverloom.errors import MissingInputError
from coverloom.plans import labels, labels_sql
from coverloom.sources.geojson import (
    parse_documents,
    read_geojson_files,
    validate_features,
)
from coverloom.sources.outputs import Output
from tests.support import (
    assert_same_rows,
    box,
    image_pixel,
    label_file,
    polygon,
    collect_sorted_rows,
    run_sql,
)

TRIANGLE = [[75, 20], [75.5, 20], [75.5, 21], [75, 20]]


def feature(properties, geometry_type="Polygon", coordinates=(TRIANGLE,)) -> dict:
    geometry = geometry_type and {"type": geometry_type, "coordinates": coordinates}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_feature_collection(*features, epsg=None) -> dict:
    crs = (
        {"crs": {"properties": {"name": f"urn:ogc:def:crs:EPSG::{epsg}"}}}
        if epsg
        else {}
    )
    return {"type": "FeatureCollection", **crs, "features": features}


def test_only_well_formed_feature_collections_are_readable(spark, tables):
    valid = json.dumps(make_feature_collection(feature({"class": "Water"})))
    # Synthetic file contents, intentionally malformed.
    malformed = [
        None,
        "",
        "null",
        "7",
        valid[:-1],
        valid + "}",
        valid + " x",
        valid + valid,
        f"[{valid}]",
        f"{valid}]",
    ]
    malformed += [
        f"{valid}, {valid}",
        valid.replace('"', "'"),
        '{"features": {}}',
        '{"features": "[]"}',
        "{}",
    ]
    malformed += [
        valid + ', {"complete": true}] junk',
        valid + ', {"_complete": true}] junk',
        f'{valid} "',
    ]
    files = [
        label_file(file_id, body)
        for file_id, body in enumerate([f"\n {valid} \n", *malformed])
    ]
    actual = collect_sorted_rows(
        labels.class_column_detect(spark, tables(label_files=files))
    )
    assert actual[0] == (0, "ok", "class", 1, 1)
    assert actual[1:] == [
        (file_id, "unreadable", None, None, None) for file_id in range(1, len(files))
    ]


def test_class_column_uses_explicit_name_or_first_known_candidate(spark, tables):
    two_candidates = make_feature_collection(
        feature(None),
        feature({"id": 1, "LULC": None, "Class": "Water"}),
        feature({"LULC": 2, "nested": {"category": [1]}}, "Point", [1, 2]),
        feature({"LULC": "2"}),
        feature({"LULC": "2 "}),
    )
    files = [
        label_file(1, two_candidates),
        label_file(2, two_candidates, "id"),
        label_file(3, two_candidates, "class"),
        label_file(4, make_feature_collection(feature({"class ": "Water"}))),
        label_file(5, make_feature_collection()),
        label_file(
            6,
            make_feature_collection(None, 3, feature([1]), feature({"a.b": "x"})),
            "a.b",
        ),
    ]
    assert collect_sorted_rows(
        labels.class_column_detect(spark, tables(label_files=files))
    ) == [
        (1, "ok", "LULC", 5, 2),
        (2, "ok", "id", 5, 1),
        (3, "no_class_column", None, 5, None),
        (4, "no_class_column", None, 1, None),
        (5, "no_class_column", None, 0, None),
        (6, "ok", "a.b", 4, 1),
    ]


def test_invalid_files_and_features_are_quarantined(spark, tables, output_dir):
    water = {"class": "Water"}
    triangle_3d = [[*point, 9.5] for point in TRIANGLE]
    body = make_feature_collection(
        feature(
            {"class": " Forêt"}, "MultiPolygon", [[triangle_3d, TRIANGLE], [TRIANGLE]]
        ),
        feature({"class": None}),
        feature(water, "LineString", TRIANGLE),
        feature(water, None),
        feature(water, coordinates=[]),
        feature(water, coordinates=TRIANGLE),
        feature(water, coordinates=[[[75, None], *TRIANGLE]]),
        feature(water, coordinates=[[[75], *TRIANGLE]]),
        feature(water, coordinates=[TRIANGLE, [["east", 20], *TRIANGLE]]),
        feature({"class": 2}),
        epsg=3857,
    )
    input_dir = tables(
        label_files=[
            label_file(1, body),
            label_file(2, "{"),
            label_file(3, make_feature_collection(feature({}))),
        ]
    )
    assert collect_sorted_rows(
        labels.label_file_ingest(spark, input_dir, output_dir)
    ) == [
        (1, 0, " Forêt", 3857, 3, 12, 75, 20, 75.5, 21),
        (1, 9, "2", 3857, 1, 4, 75, 20, 75.5, 21),
    ]
    assert collect_sorted_rows(
        Output(spark, output_dir).read("quarantine"), "file_id", "feature_no", "reason"
    ) == [
        (1, 1, "no_label"),
        (1, 2, "not_a_polygon"),
        (1, 3, "not_a_polygon"),
        *[(1, feature_no, "malformed_coordinates") for feature_no in range(4, 9)],
        (2, None, "unreadable"),
        (3, None, "no_class_column"),
    ]


def test_json_encoded_strings_are_not_parsed_as_json(spark, tables, output_dir):
    water = {"class": "Water"}
    # Synthetic features, each with one value intentionally encoded as a string.
    stringified_features = [
        feature(water, coordinates=json.dumps([TRIANGLE])),
        feature(json.dumps(water)),
        json.dumps(feature(water)),
        feature(water) | {"geometry": json.dumps(feature(water)["geometry"])},
        feature(water, coordinates=[[["75", "20"], *TRIANGLE]]),
    ]
    edge_case_labels = ['_a "b" \\', "", '{"x": 1}', {"x": ["_y"]}, True]
    body = make_feature_collection(
        *stringified_features,
        *[feature({"class": label}) for label in edge_case_labels],
    )
    injected_body = (
        json.dumps(make_feature_collection(feature(water)))
        + ', {"complete": true}] junk'
    )
    input_dir = tables(label_files=[label_file(1, body), label_file(2, injected_body)])
    valid_df = labels.label_file_ingest(spark, input_dir, output_dir).orderBy(
        "feature_no"
    )
    assert [row.label for row in valid_df.collect()] == [
        *edge_case_labels[:3],
        '{"x":["_y"]}',
        "true",
    ]
    assert collect_sorted_rows(
        Output(spark, output_dir).read("quarantine"), "file_id", "feature_no", "reason"
    ) == [
        (1, 0, "malformed_coordinates"),
        (1, 1, "no_label"),
        (1, 2, "not_a_polygon"),
        (1, 3, "not_a_polygon"),
        (1, 4, "malformed_coordinates"),
        (2, None, "unreadable"),
    ]


def test_files_with_unsupported_crs_are_reported(spark, tables, output_dir):
    files = [
        label_file(epsg, make_feature_collection(feature({}), epsg=epsg))
        for epsg in (27700, 32643)
    ]
    points_df = labels.polygon_reproject_utm(
        spark, tables(label_files=files), output_dir
    )
    assert collect_sorted_rows(points_df, "file_id", "point_no", "x", "y") == [
        (32643, n, *point) for n, point in enumerate(TRIANGLE)
    ]
    assert collect_sorted_rows(
        Output(spark, output_dir).read("unsupported_files"), "epsg"
    ) == [(27700,)]


def test_geojson_files_are_read_from_storage(spark, tmp_path):
    (tmp_path / "lake.geojson").write_text(
        json.dumps(make_feature_collection(feature({"LULC": "Water"})), indent=2)
    )
    features_df = validate_features(
        parse_documents(read_geojson_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(features_df, "label", "epsg", "reason") == [
        ("Water", 4326, None)
    ]
    with pytest.raises(MissingInputError):
        read_geojson_files(spark, str(tmp_path / "absent.geojson"))


def test_rasterize_includes_cells_touched_at_edges_and_corners(spark, tables):
    polygons = [
        polygon(1, "one whole cell", box(0, 0, 10, 10)),
        polygon(2, None, [(1, 1), (2, 1), (2, 2)]),
        polygon(3, "with a hole", box(1, 1, 49, 49), box(11, 11, 39, 39)),
        polygon(4, "tip on a centre", [(1, 1), (9, 1), (5, 5)]),
    ]
    cells = {polygon_id: {} for polygon_id in range(1, 5)}
    for row in labels.polygon_rasterize(
        spark, tables(label_polygons=polygons)
    ).collect():
        cells[row.polygon_id][row.cx, row.cy] = row.centre_inside
    assert cells[1] == {
        (x, y): (x, y) == (0, 0) for x in (-1, 0, 1) for y in (-1, 0, 1)
    }
    assert cells[2] == {(0, 0): False}
    assert cells[3] == {
        (x, y): bool({x, y} & {0, 4}) for x, y in np.ndindex(5, 5) if (x, y) != (2, 2)
    }
    assert cells[4] == {(0, 0): True}


@pytest.mark.parametrize(
    "name",
    [
        "polygon_rasterize",
        "label_conflicts",
        "training_sample_extract",
        "two_date_samples",
        "polygon_zonal_stats",
    ],
)
def test_self_intersecting_polygons_match_reference_sql(spark, tables, name):
    # Vertices on a 2.5 m grid often fall on cell edges and centres. The rings intersect themselves and each other.
    rng = np.random.default_rng(5)
    geometries = [
        [
            (rng.integers(-16, 16, (rng.integers(3, 8), 2)) * 2.5).tolist()
            for _ in range(rng.integers(1, 3))
        ]
        for _ in range(60)
    ]
    label_values = ["Water", "water", "Barren", None]
    polygons = [
        polygon(n, label_values[rng.integers(4)], *geometries[n % 60])
        for n in rng.permutation(120).tolist()
    ]
    pixels = [
        image_pixel(
            cx, cy, 0.2, site_id, obs_year, b8=rng.choice([np.nan, -0.2, 0.2, 0.5])
        )
        for site_id, obs_year in ((1, 2019), (1, 2024), (2, 2024))
        for cx in range(-6, 3)
        for cy in range(-6, 6)
    ]
    input_dir = tables(label_polygons=polygons, image_pixels=pixels)
    assert_same_rows(
        getattr(labels, name)(spark, input_dir),
        run_sql(input_dir, getattr(labels_sql, name.upper())),
    )
