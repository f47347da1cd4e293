"""Check that skewed keys do not change results or concentrate rows in a single partition."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    spark_partition_id,
)

from grossup.operators import staging
from grossup.operators.frames import join_skewed
from grossup.operators.lookups import add_local_area
from grossup.operators.ranking import (
    compute_exact_medians,
    rank_within_groups,
    trim_by_rank,
)
from grossup.operators.units import (
    first_answer,
    get_head_rows,
    join_summary,
    join_units,
    summarise_units,
)
from grossup.settings import Trim
from tests.support import assert_same_rows, make_df, spark_settings, values

VALUES = {"grp": "string", "value": "double", "id": "bigint"}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame with most rows in one group and most values tied at zero."""
    rng = random.Random(1)
    groups = rng.choices(["huge", "small", None], [90, 5, 5], k=4000) + ["single"]
    rows = [
        {"grp": grp, "value": rng.choice([0.0, 0.0, rng.gauss(0, 5)]), "id": n}
        for n, grp in enumerate(groups)
    ]
    return make_df(spark, VALUES, rows)


@pytest.fixture
def one_large_unit(spark):
    large_unit = spark.range(20_000).selectExpr("1L AS reference", "id AS instance")
    small_units = spark.range(2, 10_000).selectExpr(
        "id AS reference", "if(id % 7 = 0, NULL, id % 3 - 1) AS instance"
    )
    return large_unit.union(small_units)


def test_ranks_match_window_function_without_sorting_a_group_in_one_task(
    spark, uneven, at_scale
):
    ranked = rank_within_groups(
        uneven, ["grp"], ["value", desc("id")], positive="value > 0"
    )
    window = Window.partitionBy("grp")
    expected = uneven.withColumns(
        {
            "positive": count_if(col("value") > 0).over(window),
            "value_rank": row_number().over(window.orderBy("value", desc("id"))),
        }
    )
    assert_same_rows(ranked, expected)
    rows_per_file = [
        spark.read.parquet(file).count()
        for file in ranked.inputFiles()
        if "/ranked-" in file
    ]
    assert max(rows_per_file) < 0.25 * sum(rows_per_file)


def test_medians_are_exact(uneven, at_scale):
    groups = {}
    for grp, value in values(uneven, "grp", "value"):
        groups.setdefault(grp, []).append(value)
    actual = dict(
        values(compute_exact_medians(uneven, ["grp"], ["id"]), "grp", "median")
    )
    assert actual == {
        grp: statistics.median(group_values) for grp, group_values in groups.items()
    }


@pytest.mark.parametrize(
    ("numbers", "trim", "kept"),
    [
        (range(1, 11), Trim(), range(1, 11)),
        (range(1, 12), Trim(), range(2, 11)),
        ([0] * 30 + list(range(1, 11)), Trim(), [0] * 30 + list(range(1, 11))),
        ([None, -5, 0, *range(1, 21)], Trim(), range(1, 19)),
        (range(1, 21), Trim(lower_percent=0, upper_percent=25), range(1, 17)),
    ],
)
def test_trimming_counts_positive_values_and_keeps_boundary_rank(
    spark, numbers, trim, kept
):
    df = make_df(
        spark,
        VALUES,
        [{"grp": "a", "value": value, "id": n} for n, value in enumerate(numbers)],
    )
    assert values(
        trim_by_rank(df, ["grp"], ["id"], trim).filter("NOT trimmed"), "value"
    ) == [(v,) for v in kept]


def test_join_summary_spreads_large_unit_across_partitions(one_large_unit, at_scale):
    joined = join_summary(
        one_large_unit, summarise_units(one_large_unit, size="count(*)")
    )
    assert_same_rows(
        joined,
        one_large_unit.withColumn(
            "size", count("*").over(Window.partitionBy("reference"))
        ),
    )
    assert largest_task_share(joined) < 0.2


def test_rows_are_not_broadcast_despite_small_size_estimate(
    spark, one_large_unit, at_scale
):
    units = spark.range(1, 2_000_000).selectExpr("id AS reference")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert largest_task_share(join_units(one_large_unit, units, "inner")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, one_large_unit, at_scale, how):
    units = spark.range(1, 12_000, 2).selectExpr(
        "id AS reference", "explode(array('x', 'y')) AS product"
    )
    assert_same_rows(
        join_units(one_large_unit, units, how),
        one_large_unit.join(units, "reference", how),
    )


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_hot_or_null_postcode_is_spread_across_partitions(
    spark, one_large_unit, at_scale, hot
):
    directory = spark.range(1000).selectExpr("string(id) AS pcd2", "'north' AS itl")
    joined = add_local_area(
        one_large_unit, directory, f"if(reference = 1, {hot}, string(reference))"
    )
    assert joined.filter("itl = 'north'").count() == 998 + (
        20_000 if hot != "NULL" else 0
    )
    assert (
        largest_task_share(joined.filter("itl IS NULL OR postcode IS NOT NULL")) < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_skewed_matches_plain_join(spark, one_large_unit, at_scale, how):
    lookup = spark.range(1, 12_000, 2).selectExpr(
        "id AS reference", "explode(array('x', 'y')) AS product"
    )
    joined = join_skewed(one_large_unit, lookup, ["reference"], ["instance"], how)
    assert_same_rows(joined, one_large_unit.join(lookup, "reference", how))


def test_unit_is_replicated_only_for_salt_buckets_it_uses(spark):
    df = spark.range(1).selectExpr(
        "1L AS reference", "explode(array(0L, 5L, 999999L)) AS instance"
    )
    assert values(summarise_units(df)) == [(1, [999_999 // 64])]


def test_heavily_duplicated_answer_is_partially_aggregated_before_shuffle(
    spark, capsys, monkeypatch
):
    answers = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id < 20000, 0, id) AS reference",
        "0L AS instance",
        "'211' AS questioncode",
        "string(id) AS response",
        "timestamp_seconds(30000 - id) AS createddate",
    )
    monkeypatch.setattr(staging, "materialise", lambda df, _: df)
    pivoted = staging.pivot_answers(answers)
    pivoted.explain()
    *_, before_any_shuffle = capsys.readouterr().out.split("Exchange")
    assert "partial_min" in before_any_shuffle
    assert values(pivoted, "reference", "q211")[:2] == [(0, 19999.0), (20000, 20000.0)]


def test_head_row_has_lowest_instance_with_nulls_last(spark):
    schema = {"reference": "string", "instance": "bigint", "status": "string"}
    records = [
        ("a", None, "last"),
        ("a", 2, "second"),
        ("a", 1, None),
        ("b", None, "only"),
    ]
    df = make_df(spark, schema, [dict(zip(schema, row)) for row in records])
    assert values(get_head_rows(df, ["instance", "status"])) == [
        ("a", 1, None),
        ("b", None, "only"),
    ]
    first_answers = summarise_units(df, status=first_answer("status"))
    assert values(first_answers, "reference", "status") == [
        ("a", "second"),
        ("b", "only"),
    ]
