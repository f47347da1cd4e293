"""Test iterative, approximate and ML results against brute-force baselines or held-out accuracy."""

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from grossup import Clips, Settings, Trim
from grossup.operators import models, robust, sketches
from grossup.operators.bootstrap import bootstrap_totals
from grossup.operators.raking import rake
from grossup.plans import analysis
from tests.forms import (
    answer,
    long_form,
    backdata_row,
    row,
    short_form,
    unit,
    unreturned_form,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_report,
    run_sql,
    values,
    write_inputs,
)


def test_raking_matches_row_level_iterative_proportional_fitting(spark, tmp_path):
    rng = random.Random(3)
    margin_levels = {
        "region": ["AA", "BA", "BB"],
        "employment": [1, 15, 300],
        "formtype": ["0001", "0006"],
    }
    units = [
        unit(
            n,
            status=rng.choice(["Clear", "Form sent out"]),
            **{name: rng.choice(levels) for name, levels in margin_levels.items()},
        )
        for n in range(120)
    ]
    excluded_units = [
        unit(200, region=None),
        unit(201, employment=-1),
        unit(202, region="XX", status="Form sent out"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", contributors=units + units[:9] + excluded_units
    )

    respondents = [record for record in units if record["status"] == "Clear"]
    weights = {record["reference"]: 1.0 for record in respondents}
    for margin in list(margin_levels) * 100:
        targets = Counter(record[margin] for record in units)
        weight_sums = Counter()
        for record in respondents:
            weight_sums[record[margin]] += weights[record["reference"]]
        for record in respondents:
            weights[record["reference"]] *= (
                targets[record[margin]] / weight_sums[record[margin]]
            )

    raked_df = analysis.raked_response_weights(
        spark, data_dir, Settings(folder=str(tmp_path))
    )
    assert dict(values(raked_df, "reference", "weight")) == pytest.approx(
        weights, rel=1e-7
    )
    assert read_report(tmp_path, "raking")["converged"]


def test_raking_reports_non_convergence_for_infeasible_margins(spark):
    records = [("a", "x", True), ("b", "y", True), ("a", "y", False)]
    df = make_df(
        spark,
        {"p": "string", "q": "string", "ok": "boolean"},
        [dict(zip(("p", "q", "ok"), record)) for record in records],
    )
    result = rake(df, "ok", ["p", "q"])
    assert (
        result.iterations,
        result.converged,
        values(result.respondents, "weight"),
    ) == (100, False, [(1.0,), (2.0,)])
    assert rake(df, "false", ["p", "q"]).respondents.count() == 0


def reference_huber_mean(numbers, steps=200):
    centre = statistics.median(numbers)
    threshold = (
        1.345 * 1.4826 * statistics.median(abs(number - centre) for number in numbers)
    )
    for _ in range(steps if threshold else 0):
        previous_centre, centre = centre, statistics.fmean(
            min(max(number, centre - threshold), centre + threshold)
            for number in numbers
        )
        if abs(centre - previous_centre) < 1e-10:
            break
    return centre


def test_robust_growth_links_match_reference_huber_mean(spark, tmp_path):
    rng = random.Random(5)
    ratios_by_division = {
        1: [rng.lognormvariate(0, rng.choice([0.1, 2])) for _ in range(300)],
        2: [1.5],
        3: [2.0, 2.0, 9.0],
        4: [1.0, 3.0],
    }
    unit_ratios = [
        (division, ratio)
        for division, ratios in ratios_by_division.items()
        for ratio in ratios
    ]
    frozen_rows = [
        record
        for n, (division, ratio) in enumerate(unit_ratios)
        for record in long_form(n, {"q211": ratio}, rusic=division * 1000 + 7)
    ]
    frozen_rows += [
        *long_form(901, {"q211": 5.0}, rusic=None),
        *long_form(902, {"q211": -5.0}),
        unreturned_form(903),
    ]
    backdata = [
        backdata_row(n, q211=1.0) for n in (0, *range(len(unit_ratios)), 901, 902, 903)
    ]
    links_df = analysis.robust_growth_links(
        spark, write_inputs(tmp_path, frozen_responses=frozen_rows, backdata=backdata)
    )
    assert values(links_df) == [
        (
            division,
            len(ratios),
            pytest.approx(
                math.exp(reference_huber_mean([math.log(ratio) for ratio in ratios])),
                rel=1e-12,
            ),
        )
        for division, ratios in ratios_by_division.items()
    ]


def test_huber_mean_reports_non_convergence_at_max_steps(spark):
    numbers = [0.0, 1.0, 2.0, 5.0, 40.0]
    schema = {"reference": "bigint", "grp": "string", "value": "double"}
    df = make_df(
        spark,
        schema,
        [
            {"reference": n, "grp": "a", "value": value}
            for n, value in enumerate(numbers)
        ],
    )
    means_df = robust.huber_means(df, "grp", max_steps=2)
    assert values(means_df, "centre", "converged") == [
        (pytest.approx(reference_huber_mean(numbers, steps=2)), False)
    ]


def test_huber_means_and_raking_handle_high_cardinality_groups(spark):
    df = spark.range(2 * 110_000).selectExpr(
        "id AS reference", "id div 2 AS grp", "double(id) AS value"
    )
    means_df = robust.huber_means(df, "grp")
    assert means_df.filter("converged AND centre = 2 * grp + 0.5").count() == 110_000
    result = rake(
        df.selectExpr("*", "grp % 7 AS band"), "reference % 2 = 0", ["grp", "band"]
    )
    assert (result.iterations, result.respondents.filter("weight = 2").count()) == (
        1,
        110_000,
    )


def is_within_rank_tolerance(sorted_values, value, quantile, relative_error):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(7)
    groups = {
        n: sorted(float(round(rng.paretovariate(0.5))) for _ in range(size))
        for n, size in enumerate([1, 9, 10, 20_000], 1)
    }
    records = [
        (group, value)
        for group, numbers in groups.items()
        for value in [*numbers, 0.0, -1.0, None]
    ]

    long_form_df = make_df(
        spark,
        "frozen_responses",
        [
            row(n, 1, q200="C", q201=group, q211=value)
            for n, (group, value) in enumerate(records)
        ],
    )
    bounds = values(
        sketches.estimate_trim_bounds(long_form_df, Trim()),
        "q201",
        "donor_count",
        "lower_bound",
        "median_value",
        "upper_bound",
    )
    assert [group_bounds[:2] for group_bounds in bounds] == [
        (group, len(numbers)) for group, numbers in groups.items()
    ]
    for group, _, *estimates in bounds:
        assert all(
            is_within_rank_tolerance(groups[group], value, quantile, 0.01)
            for value, quantile in zip(estimates, (0.15, 0.5, 0.85))
        )

    short_form_df = make_df(
        spark,
        "frozen_responses",
        [
            short_form(n, cellnumber=group, q701=value)
            for n, (group, value) in enumerate(records)
        ],
    )
    cutoffs = values(
        sketches.estimate_outlier_cutoffs(short_form_df, Clips()),
        "cellnumber",
        "cutoff",
        "above_count",
    )
    assert [group for group, _, _ in cutoffs] == [3, 4]
    for group, cutoff, above_count in cutoffs:
        assert is_within_rank_tolerance(groups[group], cutoff, 0.95, 0.005)
        assert above_count == sum(value > cutoff for value in groups[group])


def test_approximate_coverage_is_close_to_exact_counts(spark, large_dir):
    query = """SELECT questioncode, coalesce(month, 'all'), count(*), count(DISTINCT reference)
               FROM (SELECT *, strftime(createddate, '%Y-%m') AS month FROM responses WHERE trim(response, ' ') <> '')
               GROUP BY questioncode, ROLLUP (month)"""
    expected = values(run_sql(query, large_dir))
    actual = values(analysis.approx_question_coverage(spark, large_dir))
    assert [counts[:3] for counts in actual] == [counts[:3] for counts in expected]
    assert [counts[3] for counts in actual] == pytest.approx(
        [counts[3] for counts in expected], rel=0.05, abs=2
    )


def test_coverage_counts_distinct_units_and_ignores_blank_responses(spark):
    responses = [answer(1, 0, 211, "5")] * 3 + [
        answer(1, 1, 211, "5", month=4),
        answer(2, 0, 211, " "),
        answer(3, 0, 211, None),
    ]
    actual = values(
        sketches.estimate_question_coverage(make_df(spark, "responses", responses))
    )
    assert actual == [
        ("211", "2024-03", 3, 1),
        ("211", "2024-04", 1, 1),
        ("211", "all", 4, 1),
    ]


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_bootstrap_errors_match_analytic_formula_for_any_block_size(spark, block_rows):
    rng = random.Random(11)
    cells = {
        1: (1000, [rng.gauss(500, 20) for _ in range(200)]),
        2: (50, [3.0, None]),
        3: (40, [1e6]),
    }
    schema = {
        "reference": "bigint",
        "cellnumber": "bigint",
        "uni_count": "bigint",
        "spend": "double",
        "flat": "double",
    }
    records = [
        (cell, size, value, 1.0)
        for cell, (size, numbers) in cells.items()
        for value in numbers
    ]
    sample_df = make_df(
        spark,
        schema,
        [dict(zip(schema, (n, *record))) for n, record in enumerate(records)],
    )
    strata = [
        (size, [value or 0.0 for value in numbers]) for size, numbers in cells.values()
    ]
    variance = sum(
        size**2 * statistics.variance(numbers) / len(numbers)
        for size, numbers in strata
        if len(numbers) > 1
    )

    totals_df = bootstrap_totals(sample_df, ["spend", "flat"], block_rows=block_rows)
    (_, *constant_stats), (_, estimate, standard_error, lower, upper) = values(
        totals_df
    )
    assert estimate == pytest.approx(
        sum(size * statistics.fmean(numbers) for size, numbers in strata)
    )
    assert (
        standard_error == pytest.approx(math.sqrt(variance), rel=0.1)
        and lower < estimate < upper
    )
    # The total of a constant column varies only if a replicate draws the wrong number of rows.
    assert constant_stats == pytest.approx([1090, 0, 1090, 1090], abs=1e-6)
    assert_same_rows(
        bootstrap_totals(
            sample_df.repartition(5), ["spend", "flat"], block_rows=block_rows
        ),
        totals_df,
    )


def test_bootstrap_job_matches_analytic_formula_on_survey_data(spark, rough_dir):
    query = """SELECT variable, sum(size * mean), sqrt(sum(size * size * coalesce(spread, 0) / n))
                 FROM (SELECT variable, uni_count::DOUBLE AS size, count(*) AS n, avg(x) AS mean, var_samp(x) AS spread
                       FROM (SELECT *, unnest(['q709', 'q710', 'q711']) AS variable,
                                    unnest([coalesce(q709, 0), coalesce(q710, 0), coalesce(q711, 0)]) AS x
                             FROM frozen_responses JOIN cell_universe ON cell_no = cellnumber)
                       WHERE legalstatus IS DISTINCT FROM '7' AND selectiontype = 'P' AND formtype = '0006'
                         AND status IN ('Clear', 'Clear - overridden') AND instance = 0
                       GROUP BY variable, cellnumber, uni_count)
                 GROUP BY variable"""
    expected = [
        (name, pytest.approx(total), pytest.approx(standard_error, rel=0.2))
        for name, total, standard_error in values(run_sql(query, rough_dir))
    ]
    assert (
        values(
            analysis.bootstrap_standard_errors(spark, rough_dir),
            "variable",
            "estimate",
            "standard_error",
        )
        == expected
    )


def test_defence_model_beats_base_rate_and_scores_unseen_rows(
    spark, large_dir, tmp_path
):
    predictions = values(
        analysis.civil_defence_model(spark, large_dir, Settings(folder=str(tmp_path))),
        "label",
        "p_defence",
    )
    assert all(0 <= probability <= 1 for _, probability in predictions)
    labelled = [
        (float(label == "D"), probability)
        for label, probability in predictions
        if label
    ]
    brier_score = statistics.fmean(
        (target - probability) ** 2 for target, probability in labelled
    )
    assert brier_score < 0.8 * statistics.pvariance(target for target, _ in labelled)
    assert read_report(tmp_path, "civil_defence_model_errors")[
        "model_error"
    ] == pytest.approx(brier_score)

    unseen_rows = [
        {"reference": 1, "instance": 1, "formtype": "0001"},
        row(2, 1, q201=-5, region="??"),
    ]
    model = PipelineModel.load(str(tmp_path / "files-1" / "civil_defence_model"))
    scored_df = models.DEFENCE_LEARNER.score(
        model,
        models.build_line_features(make_df(spark, "frozen_responses", unseen_rows)),
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 2


def test_unit_labels_do_not_leak_into_their_own_scores(spark, tmp_path):
    def get_scores_by_unit(input_dir, label):
        frozen_rows = [
            record
            for n in range(2, 40)
            for record in long_form(n, {"q200": "CD"[n % 2], "q201": n % 3})
        ]
        frozen_rows += long_form(1, *[{"q200": label, "q201": 7}] * 20)
        scored_df = analysis.civil_defence_model(
            spark, write_inputs(input_dir, frozen_responses=frozen_rows)
        )
        scores_by_unit = defaultdict(set)
        for reference, probability in values(scored_df, "reference", "p_defence"):
            scores_by_unit[reference].add(probability)
        return scores_by_unit

    civil_scores = get_scores_by_unit(tmp_path / "civil", "C")
    defence_scores = get_scores_by_unit(tmp_path / "defence", "D")
    assert civil_scores[1] == defence_scores[1] and civil_scores != defence_scores


def test_spend_model_beats_mean_baseline_and_is_deterministic(spark, rough_dir):
    predictions_df = analysis.spend_model_imputation(spark, rough_dir)
    rows = values(predictions_df, "reported_spend", "predicted_spend")
    assert all(0 < prediction < math.inf for _, prediction in rows)
    log_pairs = [
        (math.log(spend), math.log(prediction)) for spend, prediction in rows if spend
    ]
    rmse = math.sqrt(
        statistics.fmean((spend - prediction) ** 2 for spend, prediction in log_pairs)
    )
    assert rmse < 0.7 * statistics.pstdev(spend for spend, _ in log_pairs)
    assert values(analysis.spend_model_imputation(spark, rough_dir)) == values(
        predictions_df
    )


@pytest.mark.parametrize("status", ["Clear", "Check needed"])
def test_models_score_with_little_or_no_training_data(spark, tmp_path, status):
    data_dir = write_inputs(
        tmp_path,
        frozen_responses=[
            *long_form(1, {"q211": 5.0}, status=status),
            row(2, 1, status="Check needed"),
        ],
    )
    assert (
        analysis.civil_defence_model(spark, data_dir)
        .filter("p_defence BETWEEN 0 AND 1")
        .count()
        == 2
    )
    assert (
        analysis.spend_model_imputation(spark, data_dir)
        .filter("predicted_spend > 0")
        .count()
        == 2
    )
