"""Test distributed operators against plain Python references on multi-partition DataFrames."""

import hashlib
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkspread.operators import (
    joins,
    ordering,
    outliers,
    sampling,
    scaling,
    statistics,
)
from sparkspread.operators.neighbours import nearest_neighbours
from sparkspread.operators.trimmed_lines import fit_trimmed_lines
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def several_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def lopsided(spark):
    """Return skewed (key, row_id) rows with one hot key, as a sorted list and a randomly ordered DataFrame."""
    rows = [
        ("hot" if row_id % 4 else f"key{row_id % 40}", row_id) for row_id in range(503)
    ]
    return sorted(rows), create_small_dataframe(
        spark, random.Random(1).sample(rows, len(rows)), "key string, row_id bigint"
    )


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    sorted_rows, df = lopsided
    numbered_df, total = ordering.number_rows(df, ["key", "row_id"])
    assert total == len(sorted_rows)
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )
    assert (
        ordering.max_group_size(
            numbered_df.withColumn("slice", F.spark_partition_id()), ["slice"]
        )
        < total / 4
    )


def test_running_count_accumulates_across_partitions(lopsided):
    sorted_rows, df = lopsided
    totals = itertools.accumulate(row_id for _, row_id in sorted_rows)
    result_df = ordering.with_running_count(df, ["key", "row_id"], "row_id", "so_far")
    assert_rows_equal(
        result_df, [(*row, total) for row, total in zip(sorted_rows, totals)]
    )


@pytest.mark.parametrize("block_rows", [1, 7, 503])
def test_lag_crosses_block_boundaries(lopsided, block_rows):
    sorted_rows, df = lopsided
    lagged_df = ordering.with_previous_row(
        df, ["key", "row_id"], ["row_id"], block_rows
    )
    ids = [row_id for _, row_id in sorted_rows]
    assert_rows_equal(
        lagged_df.select("row_id", "previous.row_id"), zip(ids, [None, *ids])
    )


def test_partitioned_lag_for_large_groups_matches_window_lag(lopsided):
    df = lopsided[1].withColumn("key", F.nullif("key", F.lit("key0")))
    window_df, partitioned_df = (
        ordering.with_previous_value(df, ["key"], ["row_id"], "row_id", bound)
        for bound in (503, 10**9)
    )
    assert_rows_equal(partitioned_df, window_df.collect())


def _ids_in_hash_order(count):
    return sorted(
        range(count),
        key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest(),
    )


@pytest.mark.parametrize("count", [0, 1, 10, 11, 5_000])
def test_split_holds_out_ten_percent_rounded_up(spark, count):
    split_df = sampling.mark_test_rows(spark.range(count).toDF("row_id"))
    assert {row.row_id for row in split_df.where("is_test").collect()} == set(
        _ids_in_hash_order(count)[: -(-count // 10)]
    )


def test_split_subdivides_bucket_exceeding_sort_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SORTABLE_DIGESTS", 1)
    split_df = sampling.mark_test_rows(spark.range(50_000).toDF("row_id"))
    assert {row.row_id for row in split_df.where("is_test").collect()} == set(
        _ids_in_hash_order(50_000)[:5_000]
    )


@pytest.mark.parametrize("count", [3, 10, 13])
def test_remainder_rows_are_assigned_to_first_folds(spark, count):
    folds = np.array_split(_ids_in_hash_order(count), 5)
    expected = [
        (row_id, fold_no)
        for fold_no, fold in enumerate(folds, start=1)
        for row_id in fold.tolist()
    ]
    assert_rows_equal(
        sampling.assign_shuffled_folds(spark.range(count).toDF("row_id")), expected
    )


def test_trim_drops_row_at_exactly_two_standard_deviations(spark):
    df = create_small_dataframe(
        spark, [(0, 0.1)] * 4 + [(5, 0.1)], "x int, constant double"
    ).coalesce(1)
    assert_rows_equal(outliers.trim_outliers(df, ["x"]), [(0, 0.1)] * 4)
    assert outliers.trim_outliers(df, ["constant"]).isEmpty()
    assert outliers.mark_outliers_iteratively(df, ["constant"], 3).dropna().isEmpty()


def test_iterative_trim_detects_masked_outlier(spark):
    df = create_small_dataframe(
        spark, [(value,) for value in [1, 2] * 5 + [100, 10_000]], "x int"
    )
    assert_rows_equal(
        outliers.mark_outliers_iteratively(df, ["x"], 5).dropna(),
        [(10_000, 1), (100, 2)],
    )


def test_z_scores_use_population_standard_deviation(spark):
    df = create_small_dataframe(spark, [(1, 0.3), (5, 0.3)], "x int, constant double")
    assert_rows_equal(
        scaling.standardise(df, scaling.measure_scales(df, df.columns)),
        [(-1.0, 0.0), (1.0, 0.0)],
    )


def test_describe_returns_exact_quartiles(spark):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(1e9, 1e3, 301),
        "ties": rng.integers(0, 3, 200) * 1.0,
        "pair": np.array([1.0, 2]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("one", 4.0)]
    expected = [
        (name, len(values), *pd.Series(values).describe().tolist()[1:])
        for name, values in groups.items()
    ]
    summary_df = statistics.describe(
        create_small_dataframe(spark, rows, "name string, x double"), "name", "x"
    )
    assert_rows_equal(
        summary_df, [*expected, ("one", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)]
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, 1.0, 0.1, None),
        (4.0, None, 0.1, 3.0),
        (8.0, 7.0, 0.1, None),
    ]
    pdf = pd.DataFrame(rows, columns=list("abcd"), dtype=float)
    pearson = pdf.corr().astype(object).where(pdf.corr().notna(), None)
    expected = [
        (a, b, len(pdf.dropna(subset=[a, b])), pearson[a][b]) for a in pdf for b in pdf
    ]
    df = create_small_dataframe(spark, rows, "a double, b double, c double, d double")
    assert_rows_equal(statistics.correlation_matrix(df, df.columns), expected)


@pytest.mark.parametrize(
    "values", [[step / 10 for step in range(51)], [-3.0, -3.0, 8.5], [2.0, 2.0]]
)
def test_histogram_matches_numpy_including_bin_edges(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, bins=50))
    df = create_small_dataframe(
        spark, [("model", value) for value in values], "name string, x double"
    )
    expected = [
        ("model", bin_no, edges[bin_no], edges[bin_no + 1], counts[bin_no])
        for bin_no in range(50)
    ]
    assert_rows_equal(statistics.histogram(df, "name", "x"), expected)


def _reference_refits(name, points, fits, k):
    """Refit a line to (row_id, x, y) points from scratch each round, dropping the k largest absolute residuals."""
    for round_no in range(1, fits + 1):
        if len(points) <= 2 * k:
            return
        ids, x, y = map(np.array, zip(*points))
        slope, intercept = np.polyfit(x, y, 1) if x.min() < x.max() else (0.0, y.mean())
        residuals = y - intercept - slope * x
        dropped_ids = ids[np.lexsort([ids, -np.abs(residuals)])[:k]].tolist()
        yield name, round_no, len(points), slope, intercept, np.square(
            residuals
        ).mean(), dropped_ids
        points = [point for point in points if point[0] not in dropped_ids]


@pytest.mark.parametrize("shortlist", [4, 1_000])
def test_shortlist_refits_match_full_refits(spark, shortlist):
    rng, ids = random.Random(8), itertools.count()
    datasets = {
        "heavy tails": [
            (rng.paretovariate(1), rng.paretovariate(1)) for _ in range(150)
        ],
        "constant x": [(7.0, float(rng.randrange(1_000))) for _ in range(40)],
        "all tied": [(float(x), 0.0) for x in range(30)],
        "runs out": [(rng.random(), rng.random()) for _ in range(7)],
        "too few": [(1.0, 1.0), (2.0, 5.0)],
    }
    groups = {
        name: [(next(ids), x, y) for x, y in points]
        for name, points in datasets.items()
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    df = create_small_dataframe(
        spark, rows, "name string, row_id bigint, a double, b double"
    )
    expected = [
        fit
        for name, points in groups.items()
        for fit in _reference_refits(name, points, fits=4, k=2)
    ]
    assert_rows_equal(
        fit_trimmed_lines(df, "name", "a", "b", fits=4, k=2, shortlist=shortlist),
        expected,
    )


def _executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_join_broadcasts_small_lookup_and_falls_back_to_skew_join(spark, configure):
    ids_df = spark.range(60_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, id % 500, 0) AS key", "md5(string(id)) AS x"
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 500).alias("key")).count()

    def join_and_aggregate():
        return facts_df.join(joins.broadcast_if_small(lookup_df), "key", "left").agg(
            F.max("x"), F.sum("count")
        )

    assert "BroadcastHashJoin" in _executed_plan(join_and_aggregate())
    configure(joins.BROADCAST_LIMIT_CONF_KEY, "1000")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    assert "SortMergeJoin(skew=true)" in _executed_plan(join_and_aggregate())


def test_anti_join_is_null_safe(spark):
    df = create_small_dataframe(spark, [("a",), ("",), (None,)], "market string")
    assert_rows_equal(
        joins.anti_join_values(df, "market", df.where("market IS NULL")),
        [("a",), ("",)],
    )


def _generate_skewed_points(count):
    """Generate (row_id, x, y, fold_no) rows: about a third at the origin, many ties on a grid, and a few outliers."""
    rng = random.Random(3)
    bounds = [0] * 7 + [20] * 12 + [10**6]
    return [
        (
            row_id,
            rng.randint(-bound, bound),
            rng.randint(-bound, bound),
            rng.randint(1, 3),
        )
        for row_id, bound in enumerate(rng.choices(bounds, k=count))
    ]


@pytest.mark.parametrize(
    "count, k, apart_by, broadcast_limit",
    [
        (900, 1, None, "1000000"),
        (900, 20, "fold_no", "1000000"),
        (900, 5, "fold_no", "0"),
        (4, 15, None, "1000000"),
    ],
)
def test_nearest_neighbours_match_brute_force(
    spark, configure, count, k, apart_by, broadcast_limit
):
    configure(joins.BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    points = _generate_skewed_points(count)
    queries = [*points[:200], (-1, 5 * 10**6, -3, 1)]
    expected = set()
    for _, x, y, fold in queries:
        candidates = sorted(
            ((x - px) ** 2 + (y - py) ** 2, row_id)
            for row_id, px, py, point_fold in points
            if not apart_by or point_fold != fold
        )
        query_key = (x, y, fold) if apart_by else (x, y)
        expected |= {
            (*query_key, rank, math.sqrt(sq_dist), row_id)
            for rank, (sq_dist, row_id) in enumerate(candidates[:k], 1)
        }
    input_dfs = (
        create_small_dataframe(spark, rows, "row_id bigint, x int, y int, fold_no int")
        for rows in (queries, points)
    )
    neighbours_df = nearest_neighbours(*input_dfs, ["x", "y"], k, apart_by)
    assert_rows_equal(
        neighbours_df.withColumn("neighbour", F.col("neighbour.row_id")).drop("probe"),
        expected,
    )
