"""Tests for each execution strategy of quantiles, running totals, connected components and lookups."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from coverloom.operators import components, quantiles
from coverloom.operators.components import connected_components
from coverloom.operators.joins import KeyFilter, LookupTable, salted_join
from coverloom.operators.quantiles import exact_quantiles
from coverloom.operators.ranking import with_running_totals
from coverloom.runtime import create_local_df
from tests.support import collect_sorted_rows

TARGET_QUANTILES = {
    "least": 0.0,
    "p1": 0.01,
    "median": 0.5,
    "p99": 0.99,
    "greatest": 1.0,
}


@pytest.mark.parametrize("sort_limit", [0, 1_000, 100_000])
def test_quantiles_match_numpy(spark, monkeypatch, sort_limit):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", sort_limit)
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.standard_cauchy(30_000).tolist(),
        "ascending": [float(value) for value in range(9_000)],
        "mostly equal": [0.0] * 8_000 + rng.normal(size=100).tolist(),
        "all in one bin": rng.normal(0.3, 1e-9, 5_000).tolist(),
        "every magnitude": (
            rng.choice([-1, 1], 3_000) * 10 ** rng.uniform(-300, 307, 3_000)
        ).tolist(),
        "two halves": [1.0] * 3_000 + [2.0] * 3_000,
        "mostly null": [None] * 5_000 + [1.0, 2.0, 3.0, 10.0],
        "all null": [None] * 2_000,
        "single": [-4.0],
    }
    rows = [
        (name, value, value and -value)
        for name, values in groups.items()
        for value in values
    ]
    df = create_local_df(spark, rows, "name string, a double, b double").repartition(7)
    actual = {
        row.name: row
        for row in exact_quantiles(df, ["name"], ["a", "b"], TARGET_QUANTILES).collect()
    }

    assert actual.keys() == groups.keys()
    assert (actual["mostly null"].a_p1, actual["mostly null"].a_p99) == pytest.approx(
        (1.03, 9.79)
    )
    for name, values in groups.items():
        non_null = np.array([value for value in values if value is not None])
        assert (actual[name].n_rows, actual[name].a_n) == (len(values), len(non_null))
        for column, sign in (("a", 1), ("b", -1)):
            for label, probability in TARGET_QUANTILES.items():
                expected = (
                    pytest.approx(np.quantile(sign * non_null, probability), rel=1e-12)
                    if non_null.size
                    else None
                )
                assert actual[name][f"{column}_{label}"] == expected


def test_running_totals_continue_across_partitions(spark):
    group_sizes = {1: 3, 2: 500, 3: 1, 4: 40}
    rows = [
        (group, position, position % 7)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    df = create_local_df(spark, rows, "layer int, place int, amount int").repartition(5)
    totals_df = with_running_totals(
        df, ["layer"], ["place"], turn=lit(1), total=col("amount")
    )
    assert collect_sorted_rows(totals_df, "layer", "place", "turn", "total") == [
        (group, position, position + 1, total)
        for group, size in group_sizes.items()
        for position, total in enumerate(
            accumulate(position % 7 for position in range(size))
        )
    ]


def test_connected_components_of_chain_and_star_without_broadcast(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain_edges = [(1, node, node + 1) for node in range(2_000) if node != 700]
    star_edges = [(2, 5, node) for node in range(1_000)] * 2
    components_df = connected_components(
        create_local_df(
            spark, chain_edges + star_edges, "graph int, node bigint, other bigint"
        ),
        ["graph"],
    )
    stats_df = (
        components_df.groupBy("graph", "component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(stats_df) == [
        (1, 0, 700, 701),
        (1, 701, 2_000, 1_300),
        (2, 0, 999, 1_000),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_is_small, how):
    skewed_df = spark.range(300).selectExpr("if(id < 200, 0, id % 10) AS key", "id")
    lookup_df = spark.range(6).selectExpr("id % 5 AS key", "id AS detail")
    lookup = LookupTable.of(lookup_df)
    assert not lookup.broadcast
    assert collect_sorted_rows(
        lookup.join(skewed_df, ["key"], how, spread_by=["id"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(6_000).selectExpr(
        "if(id < 4000, 0, id % 100) AS key", "id"
    )
    key_counts_df = (
        skewed_df.filter("key < 50").groupBy("key").agg(count("*").alias("n_rows"))
    )
    joined_df = salted_join(skewed_df, key_counts_df, "key", ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(key_counts_df, "key", how)
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )


def test_key_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(-5, 100).write.parquet(str(tmp_path / "stored"))
    source_df = spark.read.parquet(str(tmp_path / "stored"))
    filtered_df = KeyFilter.of(spark.range(-1, 2), "id").apply(source_df)
    assert collect_sorted_rows(filtered_df) == [(-1,), (0,), (1,)]
    assert (
        "PushedFilters: [In(id"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert KeyFilter.of(spark.range(0), "id").apply(source_df).isEmpty()


def test_large_key_set_uses_range_filters_split_at_widest_gaps(spark, nothing_is_small):
    keys_df = spark.range(1_000).filter(
        "id < 5 OR id = 100 OR id BETWEEN 300 AND 320 AND id % 2 = 0 OR id > 900"
    )
    matched_ids = [
        row.id
        for row in spark.range(-5, 1_005)
        .filter(KeyFilter.of(keys_df, "id").condition)
        .collect()
    ]
    assert matched_ids == [*range(5), 100, *range(300, 321), *range(901, 1_000)]
