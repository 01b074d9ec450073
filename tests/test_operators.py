"""Tests for joins, ordering, encoders, statistics and folds against plain Python references."""

import math
import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from dockcast.operators.folds import (
    HOLDOUT,
    TRAIN,
    Fold,
    FoldPlan,
    assign_folds,
    get_fold_cutoffs,
)
from dockcast.operators.joins import (
    BROADCAST_LIMIT_KEY,
    lookup_join,
    measure_size_bytes,
    salted_join,
)
from dockcast.operators.nearest import nearest_site
from dockcast.operators.ordering import (
    top_n_per_group,
    with_position,
    with_running_total,
)
from dockcast.operators.statistics import (
    count_nulls,
    principal_components,
    quantile_edges,
    standardize,
)
from dockcast.workspace import create_local_df
from tests.comparison import get_executed_plan, collect_tuples
from tests.made_up_inputs import NAN


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("fits", [False, True])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, configure, no_automatic_broadcast, fits, match_nulls
):
    keys = ["hot"] * 50 + ["cold", "unknown", None]
    df = create_local_df(spark, enumerate(keys), "id int, key string")
    codes = {"hot": 1, "cold": 2, "unused": 3, None: 4}
    lookup_df = create_local_df(spark, codes.items(), "key string, code int")
    configure(BROADCAST_LIMIT_KEY, measure_size_bytes(lookup_df) - (not fits))

    joined_df = lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls)

    expected = [
        (i, k, codes.get(k) if k or match_nulls else None) for i, k in enumerate(keys)
    ]
    assert sorted(collect_tuples(joined_df)) == expected
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == fits


def test_measured_size_accounts_for_long_strings(spark):
    assert (
        measure_size_bytes(create_local_df(spark, [("é" * 5000,)], "text string"))
        > 10_000
    )


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, no_automatic_broadcast, many_partitions
):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, spark.range(9000).selectExpr("id AS key", "-id AS v"), ["key"]
    )
    sizes = [
        size
        for _, size in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("v"))
        )
    ]
    assert sum(sizes) == 9000
    assert max(sizes) < 2000


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    values = random.Random(0).sample(range(-(10**6), 10**6), 3000)
    indexed_df, row_count = with_position(
        create_local_df(spark, zip(values), "v int"), ["v"], "place"
    )
    assert row_count == len(values)
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_tuples(indexed_df) == [
        (value, i) for i, value in enumerate(sorted(values))
    ]


def test_with_position_handles_empty_input(spark):
    indexed_df, row_count = with_position(spark.range(0), ["id"], "place")
    assert (collect_tuples(indexed_df), row_count) == ([], 0)


def test_running_total_resets_per_group(spark, many_partitions):
    weights = {"a": [3], "b": [i % 7 for i in range(2000)], "c": [1, 2, 3]}
    rows = [(group, i, w) for group, ws in weights.items() for i, w in enumerate(ws)]
    df = create_local_df(spark, rows[::-1], "name string, n int, weight int")
    totals_df = with_running_total(df, "name", ["n"], F.col("weight")).orderBy(
        "name", "n"
    )
    assert collect_tuples(totals_df.select("running_total", "group_total")) == [
        (running_total, sum(ws))
        for ws in weights.values()
        for running_total in accumulate(ws)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("large", F.col("id") > 0)
    top_df = top_n_per_group(df, ["large"], [F.desc("id")], 2, "place")
    assert sorted(collect_tuples(top_df)) == [
        (0, False, 1),
        (998, True, 2),
        (999, True, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_standardize_preserves_nulls_and_zeroes_constant_columns(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)]
    df = create_local_df(spark, rows, "varied double, constant double, absent double")
    scaled_df = standardize(df, df.columns).drop(*df.columns)
    assert collect_tuples(scaled_df) == [
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
        (None, 0.0, None),
    ]
    assert count_nulls(df, df.columns) == (3, {"varied": 1, "constant": 0, "absent": 3})


def test_principal_components_handle_zero_variance_columns(spark):
    df = create_local_df(spark, [(1, 7), (3, 7)], "varied int, constant int")
    projected_df = principal_components(df, df.columns, ["x", "y"])
    assert collect_tuples(projected_df) == [(1, 7, -1.0, 0.0), (3, 7, 1.0, 0.0)]
    assert collect_tuples(principal_components(df.limit(1), df.columns, ["x"])) == [
        (1, 7, 0.0)
    ]


@pytest.mark.parametrize("n_rows", [1, 3, 500])
def test_weighted_quantile_edges_are_exact(spark, many_partitions, n_rows):
    rng = random.Random(n_rows)
    rows = [(float(rng.randrange(99)), rng.randint(1, 24)) for _ in range(n_rows)]
    values = sorted(value for value, weight in rows for _ in range(weight))
    df = create_local_df(spark, [*rows, (None, 9)], "x double, weight int")
    assert collect_tuples(
        quantile_edges(df, ["x"], 40, F.col("weight")), "edge_no"
    ) == [
        ("x", k, values[math.ceil(k * len(values) / 40) - 1], len(values))
        for k in range(1, 40)
    ]


@pytest.mark.parametrize("max_candidates", [1000, 40], ids=["listed", "grid"])
def test_nearest_site_matches_brute_force(spark, max_candidates):
    rng = random.Random(3)
    # Grid-aligned sites and midpoints produce distance ties; some points lie far outside the grid.
    sites = [(rng.randrange(30) * 1.0, rng.randrange(30) * 1.0) for _ in range(400)]
    points = [(rng.randrange(60) / 2, rng.randrange(60) / 2) for _ in range(150)]
    points += [(rng.uniform(-90, 120), rng.uniform(-90, 120)) for _ in range(50)]
    points += [(7.25, 7.25)] * 100
    invalid_coords = [(None, 1.0), (1.0, NAN), (math.inf, 1.0)]

    def make_coords_df(coords):
        rows = [(i, *coord) for i, coord in enumerate(coords + invalid_coords)]
        return create_local_df(spark, rows, "id bigint, x double, y double")

    def find_nearest(x, y):
        deltas = (
            (x * 1000 - site_x * 1000, y * 1000 - site_y * 1000)
            for site_x, site_y in sites
        )
        return min(
            (math.sqrt(dx * dx + dy * dy), i) for i, (dx, dy) in enumerate(deltas)
        )[::-1]

    result_df = nearest_site(
        make_coords_df(points), make_coords_df(sites), max_candidates
    )
    assert collect_tuples(result_df, "point_id") == [
        (i, *find_nearest(*point)) for i, point in enumerate(points)
    ]


def test_nearest_site_returns_no_rows_without_sites(spark):
    points_df = create_local_df(spark, [(1, 0.0, 0.0)], "id bigint, x double, y double")
    assert nearest_site(points_df, points_df.limit(0)).isEmpty()


def test_default_folds_use_monthly_rolling_window():
    folds = FoldPlan(date(2014, 9, 1)).folds()
    first = Fold(
        0, date(2013, 9, 1), date(2014, 8, 1), date(2014, 9, 1), date(2014, 10, 1)
    )
    last = Fold(
        11, date(2014, 8, 1), date(2015, 7, 1), date(2015, 8, 1), date(2015, 9, 1)
    )
    assert (folds[0], folds[-1]) == (first, last)
    assert len(get_fold_cutoffs(folds)) == 13


def test_folds_support_expanding_window_and_multi_month_splits(spark):
    folds = FoldPlan(
        date(2020, 5, 1), 2, 2, valid_months=2, test_months=3, expanding=True
    ).folds()
    months_df = create_local_df(
        spark, [(date(2020, m, 1),) for m in range(1, 13)], "month_start date"
    )
    grouped = assign_folds(months_df, folds, [TRAIN, HOLDOUT]).groupBy("fold", "split")
    result_df = grouped.agg(F.sort_array(F.collect_list(F.month("month_start"))))
    assert collect_tuples(result_df, "fold", "split") == [
        (0, HOLDOUT, [5, 6, 7]),
        (0, TRAIN, [1, 2]),
        (1, HOLDOUT, [8, 9, 10]),
        (1, TRAIN, [1, 2, 3, 4, 5]),
    ]


@pytest.mark.parametrize("arguments", [(date(2020, 5, 2),), (date(2020, 5, 1), 0)])
def test_fold_plan_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        FoldPlan(*arguments)
