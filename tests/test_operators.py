"""Test operators against brute-force references, with thresholds low enough to exercise skew handling."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from ratemill.operators.components import connected_components, local_components
from ratemill.operators.frames import create_local_frame
from ratemill.operators.merge import merge
from ratemill.operators.ranking import rank_within_groups, ranked_median
from ratemill.operators.slicing import with_slice
from ratemill.operators.tiles import compare_in_tiles
from ratemill.operators.versions import versions
from ratemill.scratch import materialize
from tests.support import assert_rows, get_physical_plan, settings_changed

SMALL_INTS = st.none() | st.integers(0, 3)


@given(
    st.lists(st.tuples(SMALL_INTS, SMALL_INTS, SMALL_INTS)),
    st.dictionaries(SMALL_INTS, st.tuples(SMALL_INTS, SMALL_INTS)),
    st.booleans(),
)
def test_merge(spark, target_rows, changes, nulls_match):
    def has_match(key):
        return key in changes and (nulls_match or key is not None)

    updated_target = [
        (key, name, changes[key][1] if has_match(key) else value)
        for key, name, value in target_rows
    ]
    source_rows = [(key, *change) for key, change in changes.items()]
    inserted_rows = [
        row
        for row in source_rows
        if not (has_match(row[0]) and row[0] in [key for key, _, _ in target_rows])
    ]
    dfs = (
        create_local_frame(spark, rows, "key int, name int, value int")
        for rows in (target_rows, source_rows)
    )
    assert_rows(
        merge(*dfs, ["key"], ["value"], nulls_match), updated_target + inserted_rows
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 40, 3])
def test_ranks_and_medians(spark, rows_per_task):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "cool", None]),
            rng.choice([0.0, -0.0, 2.5, rng.gauss(0, 1), rng.gauss(0, 1e9)]),
        )
        for _ in range(600)
    ] + [("lone", 1.0), ("pair", 1.0), ("pair", 5e-324)]
    groups = {
        group: [value for row_group, value in rows if row_group == group]
        for group, _ in rows
    }
    df = create_local_frame(spark, rows, "name string, value double")
    ranked_df = rank_within_groups(df, ["name"], "value", len(rows), rows_per_task)
    expected = [
        (
            group,
            len(groups[group]),
            sum(other < value for other in groups[group]),
            groups[group].count(value),
        )
        for group, value in rows
    ]
    assert_rows(ranked_df.drop("value"), expected)
    medians = [(group, statistics.median(values)) for group, values in groups.items()]
    assert_rows(ranked_df.groupBy("name").agg(ranked_median("value")), medians)


def test_slices_requiring_sort_are_bounded_with_skewed_values(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 7.0D, 7 + id / 1e9) AS value")
    slice_sizes = dict(with_slice(df, "value", 1000).groupBy("slice").count().collect())
    assert (
        max(size for slice_id, size in slice_sizes.items() if slice_id % 2 == 0) <= 1500
    )
    assert max(slice_sizes.values()) == 10_000


@pytest.mark.parametrize("rows_per_task", [10_000, 60, 2])
def test_versions(spark, rows_per_task):
    rng = random.Random(2)
    rows = []
    for key in rng.choices(["hot", "calm", "rare"], [20, 10, 1], k=500):
        timestamp = datetime(2021, 3, 14) + timedelta(minutes=rng.randrange(300))
        rows.append(
            (key, timestamp, float(rng.random() < (0.03 if key == "calm" else 0.4)))
        )

    expected = []
    for key in ("hot", "calm", "rare"):
        observations = dict(
            sorted(
                (timestamp, value)
                for row_key, timestamp, value in rows
                if row_key == key
            )
        )
        change_points = [
            next(run)
            for _, run in itertools.groupby(
                observations.items(), key=lambda item: item[1]
            )
        ]
        end_times = [timestamp for timestamp, _ in change_points[1:]] + [None]
        for version, ((valid_from, value), valid_to) in enumerate(
            zip(change_points, end_times), 1
        ):
            expected.append((key, version, value, valid_from, valid_to))
    df = create_local_frame(spark, rows, "key string, seen timestamp_ntz, value double")
    assert_rows(versions(df, ["key"], "seen", "value", rows_per_task), expected)


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_versions_partition_size_is_bounded_as_table_grows(spark, size):
    df = spark.range(size).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2026-01-01' AS seen", "1D AS value"
    )
    history_df = versions(df, ["key"], "seen", "value", rows_per_task=1000)
    partition_sizes = [
        row_count
        for _, row_count in history_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 1200


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", [30_000, 60_000])
def test_versions_partition_size_is_bounded_as_hot_keys_grow(spark, monkeypatch, size):
    max_partition_sizes = []

    def materialize_spy(df):
        max_partition_sizes.append(get_max_partition_size(df))
        return materialize(df)

    monkeypatch.setattr("ratemill.operators.versions.materialize", materialize_spy)
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 SECOND AS seen"
    df = spark.range(size).selectExpr(
        "id % 20 AS key", timestamp_expr, "double(id) AS value"
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        history_df = materialize_spy(
            versions(df, ["key"], "seen", "value", rows_per_task=1000)
        )
    assert (
        history_df.count()
        == history_df.where("version = floor(value / 20) + 1").count()
        == size
    )
    assert max(max_partition_sizes) < 2000


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_versions_breaks_timestamp_ties_by_max_value_across_partitions(
    spark, rows_per_task
):
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-01' + id % 3 * INTERVAL 1 DAY AS seen"
    value_expr = "CASE WHEN id IN (0, 2998) THEN 7D WHEN id = 1502 THEN 6D ELSE id % 5 END AS value"
    df = spark.range(3000, numPartitions=6).selectExpr(
        "'busy' AS key", timestamp_expr, value_expr
    )
    first_day = datetime(2026, 1, 1)
    third_day = datetime(2026, 1, 3)
    expected = [
        ("busy", 1, 7.0, first_day, third_day),
        ("busy", 2, 6.0, third_day, None),
    ]
    assert_rows(versions(df, ["key"], "seen", "value", rows_per_task), expected)


def test_versions_plan_has_one_shuffle_one_sort_and_no_aggregate(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 SECOND AS seen"
    df = spark.range(100).selectExpr(
        "id % 20 AS key", timestamp_expr, "double(id) AS value"
    )
    plan = get_physical_plan(versions(df, ["key"], "seen", "value"))
    assert (plan.count("Exchange"), plan.count("Sort"), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        endpoint_labels = {labels[src], labels[dst]}
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    return labels


def test_local_components():
    rng = np.random.default_rng(3)
    for num_edges in range(0, 120, 2):
        edges = rng.integers(60, size=(num_edges, 2))
        assert local_components(60, *edges.T).tolist() == label_connected_components(
            60, edges
        )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain_nodes = random.Random(4).sample(range(100), 100)
    star_edges = [(150, neighbor) for neighbor in range(110, 190)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (195, 196),
        (196, 195),
        (199, 199),
    ]
    components_df = connected_components(
        create_local_frame(spark, edges, "node int, other int")
    )
    assert_rows(
        components_df,
        [
            (node, label)
            for node, label in enumerate(label_connected_components(200, edges))
            if node != label
        ],
    )


def test_each_pair_in_group_is_compared_in_exactly_one_bounded_tile(spark):
    def generate_pairs(tile, left, right):
        pairs = {
            tuple(sorted(tile["key"][[i, j]])) for i in left for j in right if i != j
        }
        return pd.DataFrame(
            [(*pair, len(tile)) for pair in pairs], columns=["first", "second", "size"]
        )

    rows = [
        ("hot" if key < 60 else "cool" if key < 63 else "lone", key)
        for key in range(64)
    ]
    members_df = create_local_frame(spark, rows, "name string, key int")
    pairs_df = compare_in_tiles(
        members_df,
        ["name"],
        "key",
        generate_pairs,
        "first int, second int, size int",
        block_size=8,
    )
    assert_rows(
        pairs_df.drop("size"),
        [
            *itertools.combinations(range(60), 2),
            *itertools.combinations(range(60, 63), 2),
        ],
    )
    assert pairs_df.where("size > 30").isEmpty()
