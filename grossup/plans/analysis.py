"""Diagnostic jobs for an estimate: imputation shares, dominant contributors, sensitivity and uncertainty."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from grossup import questionnaire as q
from grossup.functions import predicates as is_
from grossup.functions.codes import SIZE_BAND
from grossup.operators import models, robust, sketches, tables, weights
from grossup.operators.bootstrap import bootstrap_totals
from grossup.operators.changes import compute_spend_revisions
from grossup.operators.lookups import add_population
from grossup.operators.raking import rake
from grossup.operators.staging import assemble_responses
from grossup.plans.corrections import load_corrected_responses
from grossup.plans.estimation import Estimate, PublishedEstimate
from grossup.plans.run import Run
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.settings import DEFAULT_SETTINGS, Settings

UPPER_PERCENTS = (0, 1, 2, 5, 10)
LOWER_PERCENTS = (0, 5)
RAKING_MARGINS = ("region", "sizeband", "formtype")


def imputation_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each product group's estimate from returns and from each imputation method."""
    estimate = Estimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS)
    return tables.compute_imputation_shares(
        *estimate.run.together(estimate.imputation.imputed, lambda: estimate.weighted)
    )


def top_contributors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the top three enterprise groups by spend in each published region and product cell, for disclosure review."""
    return tables.find_top_contributors(
        PublishedEstimate(Run(spark, data_dir, settings), q.SPEND_COLUMNS).base
    )


def late_return_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how each cell's reported spend would change if returns received since the freeze were included."""
    run = Run(spark, data_dir, settings)
    latest_df = assemble_responses(
        run.inputs["contributors"], run.inputs["responses"], ["q211", "q709"]
    )
    return compute_spend_revisions(run.frozen, latest_df)


def outlier_clip_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the sensitivity of grossed-up short-form spend to the outlier clip percentages."""
    run = Run(spark, data_dir, settings)
    clip_percents = list(product(UPPER_PERCENTS, LOWER_PERCENTS))
    return weights.compute_clip_sensitivity(
        load_corrected_responses(run).filter(is_.BUSINESS),
        run.inputs["cell_universe"],
        clip_percents,
    )


def raked_response_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rake respondent weights to match the contributor counts by region, size band and form type simultaneously."""
    run = Run(spark, data_dir, settings)
    contributors_df = run.inputs["contributors"].selectExpr(
        UNIT_KEY, "status", "region", f"{SIZE_BAND} AS sizeband", "formtype"
    )
    result = rake(
        contributors_df.dropna(subset=RAKING_MARGINS).distinct(),
        is_.CLEAR_STATUS,
        RAKING_MARGINS,
    )
    run.workspace.report(
        "raking", iterations=result.iterations, converged=result.converged
    )
    return result.respondents.select(UNIT_KEY, *RAKING_MARGINS, "weight")


def robust_growth_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate spend growth by industry division with an iterative Huber mean, as a check on the trimmed links."""
    run = Run(spark, data_dir, settings)
    means_df = robust.huber_means(
        robust.compute_log_growth(
            load_corrected_responses(run), run.inputs["backdata"]
        ),
        "division",
    )
    run.workspace.report_rows("unconverged_divisions", means_df.filter("NOT converged"))
    return means_df.selectExpr(
        "division", "value_count AS unit_count", "exp(centre) AS link"
    )


def approx_trim_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate each product class's trimming bounds and median without ranking its donors."""
    return sketches.estimate_trim_bounds(
        load_corrected_responses(Run(spark, data_dir, settings)), settings.trim
    )


def approx_outlier_cutoffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate the upper clipping threshold for each cell and question, for screening new returns."""
    businesses_df = load_corrected_responses(Run(spark, data_dir, settings)).filter(
        is_.BUSINESS
    )
    return sketches.estimate_outlier_cutoffs(businesses_df, settings.clips)


def approx_question_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate the number of units answering each question, by month and overall, to monitor item non-response."""
    return sketches.estimate_question_coverage(
        Run(spark, data_dir, settings).inputs["responses"]
    )


def bootstrap_standard_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the grossed-up short-form totals with bootstrap standard errors and 95% confidence intervals."""
    run = Run(spark, data_dir, settings)
    returns_df = (
        load_corrected_responses(run).filter(is_.BUSINESS).filter(weights.IS_IN_SAMPLE)
    )
    sample_df = add_population(returns_df, run.inputs["cell_universe"], "inner")
    return bootstrap_totals(sample_df, q.SHORT_FORM_TOTALS, seed=settings.seed)


def _train_and_evaluate(
    run: Run, model_name: str, rows: DataFrame, learner: models.Learner
) -> DataFrame:
    """Cross-fit, report the model and baseline held-out errors, and save the full model as ``model_name``."""
    result = models.cross_fit(rows, learner, run.settings.seed)
    tasks = [
        lambda: run.workspace.report(
            f"{model_name}_errors",
            **models.compute_held_out_errors(result.scored).first().asDict(),
        )
    ]
    if result.model is not None:
        tasks.append(lambda: result.model.save((run.workspace.files / model_name).path))
    run.together(*tasks)
    return result.scored


def civil_defence_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability that each product line is defence work, as an alternative to sampling from class shares."""
    run = Run(spark, data_dir, settings)
    scored_df = _train_and_evaluate(
        run,
        "civil_defence_model",
        models.build_line_features(load_corrected_responses(run)),
        models.DEFENCE_LEARNER,
    )
    return scored_df.selectExpr(
        *ROW_KEY,
        "label",
        "score AS p_defence",
        "if(score >= 0.5, 'D', 'C') AS predicted",
    )


def spend_model_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each unit's spend from register and previous-period data, as a check on class-mean imputation."""
    run = Run(spark, data_dir, settings)
    features_df = models.build_unit_features(
        load_corrected_responses(run), run.inputs["backdata"]
    )
    scored_df = _train_and_evaluate(
        run, "spend_model", features_df, models.SPEND_LEARNER
    )
    return scored_df.selectExpr(
        UNIT_KEY, "reported_spend", "exp(score) AS predicted_spend"
    )
