"""Check that steps affecting few rows of a large table do not shuffle the rest. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from grossup.operators import corrections, outliers, staging
from grossup.operators.frames import join_skewed, with_columns
from grossup.operators.imputation import prepare, ratios
from grossup.operators.imputation.prepare import find_no_activity_contradictions
from grossup.operators.units import join_units
from grossup.settings import Clips
from grossup.sources import sizes
from grossup.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from grossup.sources.scratch import materialise
from tests.forms import POSTCODES, answer, long_form, unit
from tests.support import assert_same_rows, make_df, spark_settings, values


@pytest.fixture
def large(spark, at_scale, monkeypatch):
    """Return a single-partition table above the broadcast threshold, while a few of its keys stay below it."""
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 20_000)
    df = spark.range(6000, numPartitions=1).selectExpr(
        "nullif(id div 2, 0) AS reference",
        "id % 2 AS instance",
        "CASE WHEN id IN (10, 13) THEN '7' WHEN id > 20 THEN '1' END AS legalstatus",
        "'0001' AS formtype",
        "if(id = 30, 'No', NULL) AS q604",
        "md5(string(id)) AS q601",
    )
    return materialise(df)


def tasks(df, where="true") -> int:
    """Count the partitions that contain rows matching ``where``."""
    return len(
        {
            pid
            for pid, matches in values(df.select(spark_partition_id(), expr(where)))
            if matches
        }
    )


def test_business_rows_are_filtered_without_shuffle(large):
    business_df = staging.filter_by_survey_type(large, "business")
    assert_same_rows(business_df, large.filter("reference <> 5"))
    assert_same_rows(
        staging.filter_by_survey_type(large, "nonprofit"), large.filter("reference = 5")
    )
    assert tasks(business_df) == 1


def test_only_patched_rows_are_shuffled(large):
    condition = "coalesce(reference, 0) < 3 AND instance = 1"
    patches = large.filter(condition).selectExpr(
        "reference", "instance", "'mended' AS q601"
    )
    patched = corrections.patch_cells(large, patches, ["q601"])
    assert_same_rows(
        patched.drop("patch"),
        large.withColumn("q601", expr(f"if({condition}, 'mended', q601)")),
    )
    assert tasks(patched, "patch IS NULL") == 1


def test_finding_no_activity_contradictions_avoids_sort_merge_join(large, capsys):
    contradictions = find_no_activity_contradictions(large)
    contradictions.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert_same_rows(contradictions, large.filter("reference = 15"))


def test_join_units_shuffles_each_side_once(large, capsys):
    units = large.filter("instance = 0").selectExpr("reference", "q601 AS address")
    joined = join_units(large, units)
    joined.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_same_rows(joined, large.join(units, "reference", "left"))


def test_unit_with_only_high_instances_gets_no_non_responder_row(spark, at_scale):
    pivoted = spark.sql(
        "VALUES (1L, 500L), (2L, 0L), (4L, 70L) AS forms(reference, instance)"
    )
    units = spark.range(1, 4).selectExpr("id AS reference", "'asked' AS status")
    expected = [(1, 500, "asked"), (2, 0, "asked"), (3, None, "asked"), (4, 70, None)]
    assert values(staging.attach_unit_columns(pivoted, units)) == expected


@pytest.mark.parametrize("repeats, shuffles", [(3, 1), (2000, 2)])
def test_pivot_shuffles_once_unless_key_is_skewed(
    spark, capsys, monkeypatch, repeats, shuffles
):
    answers = spark.range(repeats).selectExpr(
        "1L AS reference",
        "0L AS instance",
        "explode(array('211', '601', 'new')) AS questioncode",
        "if(id = 0, NULL, string(5000 - id)) AS response",
        "timestamp_seconds((id + 1) div 2) AS createddate",
    )
    monkeypatch.setattr(staging, "materialise", lambda df, _: df)
    pivoted = staging.pivot_answers(answers, ["q211", "q305", "q601"], others="true")
    pivoted.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert [tuple(row) for row in pivoted.collect()] == [
        (1, 0, 4998.0, None, "4998", {"new": "4998"})
    ]


def test_large_table_keys_are_not_broadcast_despite_small_size_estimate(
    spark, large, capsys
):
    keys_df = spark.sql(
        "VALUES (1L, 0L), (1L, 2L), (NULL, 1L) AS lines(reference, instance)"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        flagged = corrections.flag_existing_keys(keys_df, large)
        flagged.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert values(flagged) == [(1, 0, True), (1, 2, None), (None, 1, True)]


def test_read_once_pivots_after_last_shuffle(spark, at_scale, capsys):
    contributors = make_df(spark, "contributors", [unit(1), unit(1), unit(2), unit(3)])
    answers = [
        answer(1, 0, 211, "9", day=5),
        answer(1, 0, 211, "4", day=2),
        answer(1, 0, 211, None),
    ]
    answers += [
        answer(2, 500, 211, "n/a"),
        answer(2, 500, 211, "1", day=2),
        answer(3, None, 211, "2"),
    ]
    answers += [
        answer(4, 70, 9001, "new"),
        answer(4, 70, 601, ""),
        *[answer(1, 1, 201, "7.0")] * 1001,
    ]
    responses = make_df(spark, "responses", answers)
    columns = ["q201", "q211", "q601"]
    df = staging.assemble_responses(
        contributors, responses, columns, keep_others=True, read_once=True
    )
    df.explain()
    _, before_last_shuffle = capsys.readouterr().out.split("Exchange", 1)
    assert "q211" not in before_last_shuffle
    assert values(df, "reference", "instance", "status", *columns, "other_answers") == [
        (1, 0, "Clear", None, 4.0, None, []),
        (1, 1, "Clear", 7, None, None, []),
        (2, 500, "Clear", None, None, None, []),
        (3, None, "Clear", None, None, None, None),
        (4, 70, None, None, None, "", [("9001", "new")]),
    ]


def test_read_once_joins_answers_to_units_in_one_shuffle(spark, at_scale, capsys):
    contributors = make_df(spark, "contributors", [unit(1), unit(2)])
    responses = make_df(
        spark, "responses", [answer(1, i, 211, "5") for i in range(6400)]
    )
    df = staging.assemble_responses(contributors, responses, ["q211"], read_once=True)
    df.explain()
    answers_plan, _ = capsys.readouterr().out.split("Scan", 1)
    assert "collect_list" in answers_plan and answers_plan.count("Exchange") == 1
    assert values(df, "reference", "instance", "q211") == [
        *((1, i, 5.0) for i in range(6400)),
        (2, None, None),
    ]
    assert tasks(df, "reference = 1") == 8


@pytest.mark.parametrize(
    "stage",
    [
        lambda contributors, responses: staging.assemble_responses(
            contributors, responses, ["q211"], True, True
        ),
        lambda contributors, responses: staging.assemble_responses(
            contributors, responses, ["q211"], True
        ),
        lambda _, responses: staging.pivot_answers(responses, ["q211"], others="true"),
    ],
    ids=["read once", "stored pivot", "pivot alone"],
)
def test_partition_size_stays_bounded_as_answer_count_or_length_grows(
    spark, at_scale, monkeypatch, stage
):
    monkeypatch.setattr(sizes, "BYTES_PER_SORT", 40_000, raising=False)
    monkeypatch.setattr(staging, "materialise", lambda df, _: df)

    def get_max_partition_rows(num_units: int, length: int) -> int:
        responses = spark.range(num_units).selectExpr(
            "id AS reference",
            "id % 3 AS instance",
            "'new' AS questioncode",
            f"repeat('x', {length}) AS response",
            "timestamp_seconds(0) AS createddate",
        )
        df = stage(make_df(spark, "contributors", [unit(1)]), responses)
        rows = values(
            df.selectExpr(
                "reference", "length(other_answers.new)", "spark_partition_id()"
            )
        )
        assert [row[:2] for row in rows] == [
            (reference, length) for reference in range(num_units)
        ]
        return max(Counter(pid for *_, pid in rows).values())

    baseline = get_max_partition_rows(2000, 100)
    assert get_max_partition_rows(8000, 100) < 1.5 * baseline
    assert get_max_partition_rows(2000, 600) < baseline / 2


def test_only_units_with_long_form_rows_are_summarised(spark, large, monkeypatch):
    is_long = "reference = 1 OR (reference = 2 AND instance = 0) OR (reference = 3 AND instance = 1)"
    frozen = conform_to_schema(
        with_columns(large, formtype=f"if({is_long}, '0001', '0006')"),
        TABLE_SCHEMAS["frozen_responses"],
    )
    captured, summarise = [], prepare.summarise_units
    monkeypatch.setattr(
        prepare,
        "summarise_units",
        lambda df, **aggs: captured.append(df) or summarise(df, **aggs),
    )
    prepared = prepare.prepare_long_forms(
        frozen, make_df(spark, "code_lookups", []), None
    )
    assert [df.count() for df in captured] == [6]
    assert values(prepared, "reference", "instance") == [(1, 0), (1, 1), (2, 0), (2, 1)]


def test_carry_forward_deduplicates_backdata_after_join(large, capsys):
    backdata = conform_to_schema(
        with_columns(large.union(large), imp_marker="'R'", q211="5D"),
        TABLE_SCHEMAS["backdata"],
    )
    form = with_columns(
        conform_to_schema(large, TABLE_SCHEMAS["frozen_responses"]).filter(
            "reference = 5"
        ),
        status="'Form sent out'",
    )
    df = with_columns(
        form,
        pg_numeric="1L",
        imp_class="'C_A'",
        imp_marker="'no_imputation'",
        manual_trim="false",
    )
    carried = ratios.carry_forward(
        materialise(ratios.find_carry_forward_units(df, backdata)),
        backdata,
        values=["q211"],
    )
    carried.explain()
    _, before_join = capsys.readouterr().out.split("Join", 1)
    assert "Aggregate" not in before_join
    assert values(carried, "reference", "instance", "q211") == [
        (5, 0, 5.0),
        (5, 1, 5.0),
    ]


@pytest.mark.parametrize(
    "how, crowded", [("inner", "code = 'hot'"), ("left", "code IS NULL")]
)
def test_join_skewed_shuffles_each_side_once_and_splits_hot_keys(
    large, capsys, how, crowded
):
    key_expr = "CASE WHEN reference < 700 THEN NULL WHEN reference < 2000 THEN 'hot' ELSE q601 END AS code"
    df = large.selectExpr("reference", "instance", key_expr)
    lookup = large.filter("reference < 2900").selectExpr(
        "if(reference = 1, 'hot', q601) AS code", "instance AS area"
    )
    joined = join_skewed(df, lookup, ["code"], ["reference", "instance"], how)
    joined.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_same_rows(joined, df.join(lookup, "code", how))
    assert tasks(joined, crowded) == 8


def test_outlier_units_are_flagged_without_shuffle(large, capsys):
    units = large.filter("instance = 0")
    ranked = units.selectExpr(
        "reference",
        "'q701' AS variable",
        "reference AS value_rank",
        "2999L AS eligible_count",
    )
    flagged = outliers.flag_outlier_units(units, ranked, Clips(0.001, 0))
    assert values(flagged.filter("auto_outlier"), "reference") == [
        (2997,),
        (2998,),
        (2999,),
    ]
    flagged.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_postcode_validation_against_large_directory_does_not_shuffle_wide_rows(
    spark, large, capsys
):
    directory = large.selectExpr("q601 AS pcd2").union(
        make_df(spark, "postcode_directory", POSTCODES).select("pcd2")
    )
    units = [
        unit(1),
        unit(2, referencepostcode="zz99zz"),
        unit(3, referencepostcode=None),
    ]
    answers = [
        answer(1, i, 601, text)
        for i, text in enumerate([None, "ab12cd", "ZZ9 9ZZ", "", "far too long"])
    ]
    snapshot = make_df(spark, "contributors", units), make_df(
        spark, "responses", answers
    )
    columns = ("reference", "instance", "q211", "postcodes_harmonised")
    staged = staging.stage_responses(*snapshot, directory).select(*columns)
    staged.explain()
    _, before_last_shuffle = capsys.readouterr().out.split(
        "Exchange hashpartitioning", 1
    )
    assert "q211" not in before_last_shuffle
    assert [postcode for *_, postcode in values(staged)] == [
        "HO1  1ME",
        "AB1  2CD",
        None,
        None,
        None,
        None,
        None,
    ]


def test_prepare_long_forms_prunes_unrequested_value_columns(spark, capsys):
    frozen = materialise(
        make_df(spark, "frozen_responses", long_form(1, {"q211": 100.0, "q250": 3.0}))
    )
    prepared = prepare.prepare_long_forms(
        frozen, make_df(spark, "code_lookups", []), None, values=["q211"]
    )
    prepared.explain("formatted")
    assert "q250" not in capsys.readouterr().out
    assert values(prepared, "instance", "q211") == [(0, None), (1, 100.0)]
