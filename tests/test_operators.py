import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from beatbook.operators import aggregates, ranking
from beatbook.operators.centres import Centre, assign_centres
from beatbook.operators.components import label_components
from beatbook.operators.numbering import number_rows
from beatbook.operators.periods import state_periods
from beatbook.operators.repeated_keys import split_by_key_uniqueness
from beatbook.operators.reshape import from_rows
from beatbook.operators.statements import run_sql
from tests import brute_force


def test_ranking_treats_null_as_smallest_value(spark):
    df = from_rows(spark, [(4,), (None,), (2,), (1,), (3,)], "v int")
    assert [row.v for row in ranking.bottom_k(df, "v", 3).collect()] == [None, 1, 2]
    assert [row.v for row in ranking.top_k(df, "v", 3).collect()] == [4, 3, 2]


def test_top_n_keeps_all_rows_of_groups_smaller_than_n(spark):
    rows = [(1, month) for month in (4, 2, 3, 1)] + [(None, 9), (None, 8)]
    top_df = ranking.top_n_per_group(
        from_rows(spark, rows, "y int, m int"), ["y"], ["m"], 3
    )
    assert set(top_df.collect()) == {
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 3),
        (None, 8, 1),
        (None, 9, 2),
    }


def test_rows_are_numbered_in_order_and_ties_span_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 2000) AS v"
    )
    numbered_df = number_rows(df, [F.desc("v")]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = numbered_df.collect()
    assert [row.row_no for row in rows] == list(range(1, 4001))
    assert [row.v for row in rows] == sorted(
        (row.v for row in df.collect()), reverse=True
    )
    assert len({row.task for row in rows if row.v == 2000}) > 2


def test_number_rows_handles_nulls_extreme_values_and_empty_input(spark):
    values = [None, -(2**63), -1, 0, 2**63 - 1]
    expected = list(itertools.product(values, values[::-1]))
    df = from_rows(spark, expected[::-1], "a bigint, b bigint")
    order_by = [F.asc("a"), F.desc("b")]
    assert number_rows(df, order_by).collect() == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]
    assert number_rows(df.limit(0), order_by).collect() == []


def test_number_rows_handles_reduced_parallelism_between_scans(
    spark, tmp_path, configure
):
    spark.range(0, 800, numPartitions=8).selectExpr("7 AS v").write.parquet(
        f"{tmp_path}/table"
    )
    configure("spark.sql.leafNodeDefaultParallelism", "8")
    numbered_df = number_rows(spark.read.parquet(f"{tmp_path}/table"), [F.asc("v")])
    configure("spark.sql.leafNodeDefaultParallelism", "1")
    assert [row.row_no for row in numbered_df.collect()] == list(range(1, 801))


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [
        (1, None, "z", 9),
        (1, 5, None, 1),
        (1, 5, "a", None),
        (2, None, None, None),
    ]
    df = from_rows(spark, rows, "k int, at int, x string, y int")
    latest_df = aggregates.latest_per_key(
        df, ["k"], ["at"], aggregates.count_as("copies")
    )
    assert set(latest_df.collect()) == {(1, 5, "a", None, 3), (2, None, None, None, 1)}


@pytest.mark.parametrize("buckets, least_alone", [(1, 0), (64, 300), (2**20, 450)])
def test_duplicate_keys_are_never_classified_as_unique(spark, buckets, least_alone):
    keys = [*range(500), *range(0, 500, 10), None, None]
    df = from_rows(spark, [*enumerate(keys)], "place int, k long")
    unique, remaining = (
        part.collect() for part in split_by_key_uniqueness(df, ["k"], buckets)
    )
    assert sorted(unique + remaining) == [*enumerate(keys)]
    assert len(unique) >= least_alone and all(keys.count(row.k) == 1 for row in unique)


def test_key_counting_uses_all_shuffle_partitions(spark):
    unique_df, _ = split_by_key_uniqueness(
        spark.range(1000).selectExpr("id % 900 AS k"), ["k"]
    )
    # Each task writes its ranges to a separate file.
    assert len(unique_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_weighted_medians_are_exact(spark):
    rng = random.Random(3)
    values = {
        "spread": [rng.expovariate(0.1) for _ in range(300)],
        "one bucket": [5 + rng.random() * 1e-6 for _ in range(100)],
        "tied": [0.0, 0.0, 1.0, 1.0],
        "single": [7.0],
    }
    rows = [
        (group, value, rng.randint(1, 5)) for group in values for value in values[group]
    ]
    df = from_rows(spark, rows, "g string, v double, w int")
    medians = dict(aggregates.weighted_median(df, ["g"], "v", "w", "median").collect())
    for group in values:
        expanded = sorted(
            value for g, value, weight in rows if g == group for _ in range(weight)
        )
        assert medians[group] == expanded[(len(expanded) - 1) // 2]


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    is_hot = "id % 3 = 0"
    is_warm = "id % 3 = 1 AND id < 90000"
    value_expr = f"CASE WHEN {is_hot} THEN -1 WHEN {is_warm} THEN -int(pow(id, 0.4)) - 2 ELSE id END"
    df = spark.range(300_000, numPartitions=8).selectExpr(f"string({value_expr}) AS v")
    exact_counts = dict(df.groupBy("v").count().filter("count > 1").collect())

    approx_counts = dict(aggregates.frequent_values(df, "v", one_in=1000).collect())
    assert approx_counts.keys() >= {
        value for value, count in exact_counts.items() if count >= 300
    }
    assert all(
        0 <= count - exact_counts[value] <= 150
        for value, count in approx_counts.items()
    )


@pytest.mark.parametrize("count", [3, 100], ids=["written out", "looped over"])
def test_assign_centres_includes_price_in_cost_and_breaks_ties_by_index(spark, count):
    distant_centres = [Centre(50.0 + n / 10, 0.0) for n in range(count - 3)]
    centres = [
        Centre(0.0, -1.0),
        Centre(0.0, 1.0),
        Centre(3.0, 0.0, price=-4.0),
        *distant_centres,
    ]
    points = from_rows(
        spark, [(0.0, 0.0), (0.0, 0.1), (1.0, 0.0)], "lat double, lon double"
    )
    assert [row.centre_no for row in assign_centres(points, centres).collect()] == [
        0,
        1,
        2,
    ]


def test_state_periods_span_hour_boundaries(spark):
    rng = random.Random(5)
    minutes = sorted(rng.sample(range(3000), 400))
    times = [datetime(2024, 3, 9) + timedelta(minutes=minute) for minute in minutes]
    history = [
        (key, ts, rng.choice(["a", "a", "a", "b", None]))
        for key in (1, 2)
        for ts in times
    ]
    history += [(3, ts, "a") for ts in times]

    runs = [
        list(run) for _, run in itertools.groupby(history, lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in itertools.zip_longest(runs, runs[1:]):
        key, start, state = run[0]
        end = next_run[0][1] if next_run and next_run[0][0] == key else None
        expected.append((key, start, end, state, len(run)))

    df = spark.createDataFrame(history, "k int, at timestamp_ntz, s string")
    assert (
        state_periods(df, "k", "at", ["s"]).orderBy("k", "valid_from").collect()
        == expected
    )


def test_connected_components_are_found_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(11)
    path_edges = list(itertools.pairwise(rng.sample(range(600), 600)))
    star_edges = [(600, leaf) for leaf in range(601, 900)]
    random_edges = [tuple(rng.choices(range(900, 1400), k=2)) for _ in range(220)]
    edges = path_edges + star_edges + random_edges + star_edges[:5]

    nodes = spark.range(1500).toDF("node")
    labelled_df = label_components(
        nodes, from_rows(spark, edges, "a bigint, b bigint"), 150
    )
    components = brute_force.partition_by_label(
        labelled_df.select("node", "component").collect()
    )
    assert components == brute_force.connected_components(range(1500), edges)


def test_run_sql_chains_statements_and_leaves_no_temp_views(spark):
    statements = {
        "even": "SELECT id FROM {numbers} WHERE id % 2 = 0",
        "total": "SELECT sum(id) * :factor FROM {even}",
    }
    result = run_sql(spark, statements, {"numbers": spark.range(5)}, {"factor": 10})
    assert result.collect() == [(60,)]
    assert spark.catalog.listTables() == []
