from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatbook.operators.joins import JOIN_METHODS, is_smaller_than, join_with
from beatbook.operators.reshape import from_rows
from beatbook.plans import (
    descent,
    descent_sql,
    station_distance,
    zip_codes,
    zip_codes_sql,
)
from tests.builders import make_incident
from tests.comparison import assert_matches_sql, get_physical_plan


@pytest.fixture
def sides(spark):
    left = from_rows(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, l string"
    )
    right = from_rows(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "w")], "k int, r string"
    )
    return left, right


@pytest.mark.parametrize("method", JOIN_METHODS)
def test_all_join_methods_return_same_rows(sides, method, as_on_a_cluster):
    left, right = sides
    matched = [(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y")]
    assert sorted(join_with(left, right, ["k"], method).collect()) == matched

    outer_df = join_with(
        left, right.toDF("other_k", "r"), {"k": "other_k"}, method, "left"
    )
    assert outer_df.columns == ["k", "l", "other_k", "r"]
    unmatched = [(2, "c", None), (None, "d", None)]
    assert Counter(map(tuple, outer_df.drop("other_k").collect())) == Counter(
        matched + unmatched
    )


@pytest.mark.parametrize(
    "method, operator",
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
        ("repartition", "REPARTITION_BY_NUM"),
        ("shuffle_replicate_nl", "CartesianProduct"),
    ],
)
def test_join_method_selects_expected_physical_operator(sides, method, operator):
    assert operator in get_physical_plan(join_with(*sides, ["k"], method))


@pytest.mark.parametrize("method", ["auto", "broadcast", "shuffle_replicate_nl"])
def test_oversized_input_falls_back_to_sort_merge_join(sides, method):
    joined = join_with(*sides, ["k"], method, limit_bytes=10)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert joined.count() == 4


def test_size_is_measured_when_estimate_is_inconclusive(spark):
    df = spark.range(1000).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert is_smaller_than(df, 1_100_000)
    assert not is_smaller_than(df, 900_000)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(
    spark, hot_key, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    left = spark.range(90_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    right = spark.range(90_000).selectExpr("id AS k", "-id AS r")

    joined = join_with(left, right, ["k"], how="left")
    stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.expr("r <=> -k"))
    )
    _, partition_sizes, match_counts = zip(*stats.collect())
    assert sum(partition_sizes) == sum(match_counts) == 90_000
    assert max(partition_sizes) < 90_000 / 8


@pytest.mark.parametrize("method", ["auto", "repartition"])
def test_hot_geocode_key_is_spread_across_partitions(
    spark, tables, tmp_path, method, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.files.maxPartitionBytes", "1m")
    spark.range(90_000, numPartitions=32).selectExpr(
        "double(if(id % 3 = 0, 0, id % 900)) AS lat",
        "-118D AS lon",
        "string(id) AS zipcode",
    ).write.parquet(f"{tmp_path}/geocode")
    data_dir = tables(
        incidents_old=[make_incident(n, lat=float(n)) for n in range(900)]
    )
    source = {
        "incidents": f"{data_dir}/incidents_old.parquet",
        "geocode": f"{tmp_path}/geocode",
    }
    matches = zip_codes.coordinate_join_all_matches(spark, source, method)
    sizes = [
        size for _, size in matches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 90_000 / 7


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, as_on_a_cluster
):
    df = spark.range(900, numPartitions=8).selectExpr("if(id < 600, 0, id) AS k", "id")
    pairs = join_with(df, df.toDF("k", "other"), ["k"], "salted", many_to_many=True)
    counts = pairs.agg(F.count("*"), F.count_distinct("id", "other")).first()
    assert counts == (600 * 600 + 300,) * 2


@pytest.mark.parametrize("method", JOIN_METHODS)
def test_coordinate_join_matches_sql_on_edge_cases(
    spark, awkward, method, as_on_a_cluster
):
    matches = zip_codes.coordinate_join_all_matches(spark, awkward, method)
    assert_matches_sql(matches, zip_codes_sql.COORDINATE_MATCHES, awkward)


def test_descent_with_nested_loop_join_matches_sql(spark, awkward):
    result = descent.descent_in_low_income(spark, awkward, "shuffle_replicate_nl")
    assert_matches_sql(result, descent_sql.DESCENT_IN_LOW_INCOME, awkward)


@pytest.mark.parametrize(
    "job",
    [
        descent.descent_in_low_income,
        descent.descent_in_high_income,
        descent.descent_by_income_band_csv,
        station_distance.gun_distance_by_division_raw,
        station_distance.incident_station_distances,
        zip_codes.coordinate_join_all_matches,
    ],
)
def test_unknown_join_method_raises(spark, awkward, job):
    with pytest.raises(ValueError, match="Unknown join method"):
        job(spark, awkward, method="quick")


def test_salted_join_supports_struct_key_with_non_nullable_field(spark):
    left = spark.range(2000).select(
        "id", F.struct((F.col("id") < 500).alias("low")).alias("key")
    )
    right = spark.range(1).select(F.struct(F.lit(True).alias("low")).alias("key"))
    result = join_with(left, right, ["key"], "salted").collect()
    assert sorted(row.id for row in result) == list(range(500))
