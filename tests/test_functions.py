import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, inline, lit

from coverloom.errors import SchemaMismatchError, UnsupportedCrsError
from coverloom.functions.geometry import make_point
from coverloom.functions.projection import project_points, with_projected
from coverloom.functions.spectral import INDEX_BANDS, INDICES, clipped_ratio
from coverloom.functions.values import class_code, class_name
from coverloom.operators.bands import append_bands, select_bands, with_indices
from coverloom.runtime import create_local_df

NAN = math.nan
INDEX_INPUT_SCHEMA = ", ".join(f"{band} double" for band in INDEX_BANDS)


def test_ratio_is_clipped_and_handles_zero_null_and_nan(spark):
    cases = [
        (0, 0, None),
        (2, 0, 1),
        (-2, 0, -1),
        (1, 2, 0.5),
        (5, 1, 1),
        (None, 1, None),
        (1, NAN, None),
    ]
    df = create_local_df(spark, cases, "top double, bottom double, expected double")
    for row in df.withColumn("found", clipped_ratio("top", "bottom")).collect():
        assert row.found == row.expected


def test_computes_indices_for_known_spectrum(spark):
    row = with_indices(
        create_local_df(spark, [(0.05, 0.1, 0.1, 0.4, 0.2)], INDEX_INPUT_SCHEMA)
    ).first()
    assert [row[name] for name in INDICES] == pytest.approx(
        [0.6, 0.45, -1 / 3, -1 / 3, -0.2]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.just(NAN) | st.floats(-10, 10)] * 5),
        min_size=20,
        max_size=60,
    )
)
def test_indices_are_null_or_within_range(spark, spectra):
    for row in with_indices(
        create_local_df(spark, spectra, INDEX_INPUT_SCHEMA)
    ).collect():
        assert all(row[name] is None or -1 <= row[name] <= 1 for name in INDICES)


def test_rejects_missing_band_columns(spark):
    with pytest.raises(SchemaMismatchError, match="b11"):
        with_indices(create_local_df(spark, [], INDEX_INPUT_SCHEMA).drop("b11"))
    with pytest.raises(SchemaMismatchError, match="b8a"):
        select_bands(create_local_df(spark, [], INDEX_INPUT_SCHEMA), [])


def test_append_bands_suffixes_or_replaces_on_name_collision(spark):
    pixels_df = create_local_df(spark, [(1, 2)], "b1 int, b1_1 int")
    new_bands = {"b1": lit(3), "b2": lit(4)}
    assert append_bands(pixels_df, new_bands).first().asDict() == {
        "b1": 1,
        "b1_1": 2,
        "b1_2": 3,
        "b2": 4,
    }
    assert append_bands(pixels_df, new_bands, replace=True).first().asDict() == {
        "b1": 3,
        "b1_1": 2,
        "b2": 4,
    }


def test_converts_between_class_names_and_codes(spark):
    df = create_local_df(
        spark, [("Water", 0), ("water", 255), (None, -1)], "label string, code int"
    )
    assert df.select(class_code("label"), class_name("code")).collect() == [
        (3, "Barren"),
        (None, None),
        (None, None),
    ]


def reference_utm_coordinates(
    lon: float, lat: float, meridian: float
) -> tuple[float, float]:
    """Compute transverse Mercator coordinates by integrating the meridian arc up to a complex latitude."""
    a = 6378137.0
    e = math.sqrt(1 - (1 - 1 / 298.257223563) ** 2)

    def isometric_latitude(phi):
        return np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi))

    target = isometric_latitude(math.radians(lat)) + 1j * math.radians(lon - meridian)
    phi = complex(math.radians(lat))
    for _ in range(20):
        phi -= (
            (isometric_latitude(phi) - target)
            * np.cos(phi)
            * (1 - (e * np.sin(phi)) ** 2)
            / (1 - e**2)
        )
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc = (
        a
        * (1 - e**2)
        * phi
        / 2
        * np.sum(weights * (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** -1.5)
    )
    return 500_000 + 0.9996 * arc.imag, 0.9996 * arc.real


@pytest.mark.parametrize(
    "epsg, meridian, sign, false_northing", [(32643, 75, 1, 0), (32719, -69, -1, 10**7)]
)
def test_utm_is_accurate_to_a_hundredth_of_a_millimetre(
    spark, epsg, meridian, sign, false_northing
):
    points = [
        (meridian + lon_offset, sign * lat)
        for lon_offset in (-4.0, -0.5, 0.0, 3.0)
        for lat in (0.0, 18.5, 45.0, 80.0)
    ]
    projected_df = with_projected(
        create_local_df(spark, points, "lon double, lat double"),
        ("lon", "lat"),
        4326,
        epsg,
        ("x", "y"),
    )
    for row in with_projected(
        projected_df, ("x", "y"), epsg, 4326, ("lon_again", "lat_again")
    ).collect():
        assert (row.x, row.y - false_northing) == pytest.approx(
            reference_utm_coordinates(row.lon, row.lat, meridian), abs=1e-5
        )
        assert (row.lon_again, row.lat_again) == pytest.approx(
            (row.lon, row.lat), abs=1e-10
        )


def test_web_mercator_extent_is_square(spark):
    corner = project_points(
        array(make_point(lit(180.0), lit(85.0511287798066))), 4326, 3857
    )
    assert spark.range(1).select(inline(corner)).first() == pytest.approx(
        (20037508.3428, 20037508.3428), abs=1e-3
    )


def test_rejects_unsupported_crs():
    with pytest.raises(UnsupportedCrsError, match="27700"):
        project_points(col("ring"), 27700, 32643)
