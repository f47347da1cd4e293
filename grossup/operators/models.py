"""Model-based alternatives to class-based imputation, evaluated on held-out units."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from grossup.functions import predicates as is_
from grossup.functions.codes import DIVISION, ROW_SPEND, SIZE_BAND
from grossup.functions.measures import total
from grossup.functions.sql import all_of
from grossup.operators.frames import aggregate, union_all
from grossup.operators.units import head_row_struct
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.session import together
from grossup.sources.scratch import materialise, scratch_folder

# Round scores for reproducibility: further decimal places vary with task completion order.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Learner:
    """Specification of a model that predicts ``target`` from ``features``.

    ``estimator`` takes the number of training examples, so it can regularise small datasets more strongly.
    ``prior`` is the fallback score when there is no training data.
    """

    features: tuple[str, ...]
    estimator: Callable[[int], Pipeline]
    output: Callable[[], Column]
    prior: float

    def score(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add a ``score`` column using a fitted or loaded model. ``df`` must contain the feature columns."""
        if model is None:
            return df.withColumn("score", lit(self.prior))
        return model.transform(df).select(
            *df.columns, F.round(self.output(), SCORE_DECIMALS).alias("score")
        )


class CrossFitResult(NamedTuple):
    """All rows with their held-out ``score``, and the model fitted on all labelled rows (None if there are none)."""

    scored: DataFrame
    model: PipelineModel | None


def cross_fit(
    df: DataFrame, learner: Learner, seed: int = 0, num_folds: int = 4
) -> CrossFitResult:
    """Score labelled rows out-of-fold, with folds grouped by unit, and unlabelled rows with the full model.

    Identical examples are first aggregated into one weighted row to make optimiser iterations cheaper.
    """
    df = materialise(
        df.withColumn("fold", pmod(xxhash64(UNIT_KEY, lit(seed)), num_folds)),
        "features",
    )
    labelled_df = df.filter("target IS NOT NULL")
    examples = materialise(
        aggregate(
            labelled_df, ["fold", "target", *learner.features], weight="count(*)"
        ),
        "examples",
    )

    def fit(train_df: DataFrame) -> PipelineModel | None:
        num_examples = train_df.agg(F.sum("weight")).first()[0]
        if not num_examples:
            return None
        # Save and reload to drop the training summary, which references the session and cannot be serialised to tasks.
        with scratch_folder(df.sparkSession, "model") as path:
            learner.estimator(num_examples).fit(train_df).save(path)
        return PipelineModel.load(path)

    training_sets = [
        examples,
        *(examples.filter(col("fold") != fold) for fold in range(num_folds)),
    ]
    full_model, *fold_models = together(
        df.sparkSession, *(partial(fit, train_df) for train_df in training_sets)
    )
    scored_folds = [
        learner.score(model, labelled_df.filter(col("fold") == fold))
        for fold, model in enumerate(fold_models)
    ]
    return CrossFitResult(
        materialise(
            union_all(
                *scored_folds, learner.score(full_model, df.filter("target IS NULL"))
            ),
            "scored",
        ),
        full_model,
    )


def compute_held_out_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the scores and of a baseline that always predicts the mean."""
    return aggregate(
        scored,
        [],
        examples="count(target)",
        model_error="avg(pow(score - target, 2))",
        baseline_error="var_pop(target)",
    )


def _category_expr(value: str) -> str:
    return f"coalesce(string({value}), 'unknown')"


def _log_size_expr(value: str) -> str:
    return f"if({value} > 0, ln({value}), 0D)"


# Categorical features are hashed, so unseen values need no special handling.
LINE_CATEGORICAL_FEATURES = {
    "product": _category_expr("q201"),
    "division": _category_expr(DIVISION),
    "division_if_no_product": _category_expr(f"if(q201 IS NULL, {DIVISION}, NULL)"),
    "sizeband": _category_expr(SIZE_BAND),
    "region": _category_expr("region"),
    "largest_firms": _category_expr(is_.IN_REFERENCE_LIST_CELL),
}


def build_line_features(responses: DataFrame) -> DataFrame:
    """Build features for each long-form product line. On clear-status rows, ``target`` is 1 for defence and 0 for civil."""
    lines_df = responses.filter(
        all_of(is_.LONG, is_.DETAIL, f"NOT {is_.POSTCODE_ONLY}")
    )
    label_expr = f"if({is_.CLEAR_STATUS} AND q200 IN ('C', 'D'), q200, NULL)"
    feature_exprs = (
        f"{sql} AS {name}" for name, sql in LINE_CATEGORICAL_FEATURES.items()
    )
    return lines_df.selectExpr(
        *ROW_KEY,
        f"{label_expr} AS label",
        f"double({label_expr} = 'D') AS target",
        *feature_exprs,
    )


def _build_logistic_pipeline(examples: int) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=list(LINE_CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=2048,
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        family="binomial",
        regParam=40 / examples,
        tol=1e-3,
    )
    return Pipeline(stages=[hasher, regression])


DEFENCE_LEARNER = Learner(
    tuple(LINE_CATEGORICAL_FEATURES),
    _build_logistic_pipeline,
    lambda: vector_to_array("probability")[1],
    0.5,
)

# Previous-period spend is the strongest predictor when available, so interaction terms give size a separate slope there.
UNIT_NUMERIC_FEATURES = {
    "log_employment": _log_size_expr("employment"),
    "log_turnover": _log_size_expr("frozenturnover"),
    "log_prior_spend": _log_size_expr("prior_spend"),
    "has_employment": "if(employment > 0, 1D, 0D)",
    "has_turnover": "if(frozenturnover > 0, 1D, 0D)",
    "has_prior_spend": "if(prior_spend > 0, 1D, 0D)",
    "log_employment_if_prior": f"if(prior_spend > 0, {_log_size_expr('employment')}, 0D)",
    "log_turnover_if_prior": f"if(prior_spend > 0, {_log_size_expr('frozenturnover')}, 0D)",
}
UNIT_CATEGORICAL_FEATURES = {
    "division": _category_expr(DIVISION),
    "form": _category_expr("formtype"),
    "region": _category_expr("region"),
    "largest_firms": _category_expr(is_.IN_REFERENCE_LIST_CELL),
}


def build_unit_features(responses: DataFrame, backdata: DataFrame) -> DataFrame:
    """Build register and previous-period features for each unit with a clear or bad status. ``target`` is log spend."""
    register_cols = [
        "status",
        "employment",
        "frozenturnover",
        "rusic",
        "cellnumber",
        "formtype",
        "region",
    ]
    units_df = aggregate(
        responses,
        [UNIT_KEY],
        head=head_row_struct(register_cols),
        spend=total(ROW_SPEND),
    ).select("*", "head.*")
    history_df = aggregate(
        backdata.select(*ROW_KEY, "q211").distinct(),
        [UNIT_KEY],
        prior_spend="sum(q211)",
    )
    reported_spend_expr = f"if({is_.CLEAR_STATUS} AND spend > 0, spend, NULL)"
    feature_exprs = (
        f"{sql} AS {name}"
        for name, sql in {**UNIT_NUMERIC_FEATURES, **UNIT_CATEGORICAL_FEATURES}.items()
    )
    in_scope_df = units_df.filter(f"{is_.CLEAR_STATUS} OR {is_.BAD_STATUS}").join(
        history_df, UNIT_KEY, "left"
    )
    return in_scope_df.selectExpr(
        UNIT_KEY,
        f"{reported_spend_expr} AS reported_spend",
        f"ln({reported_spend_expr}) AS target",
        *feature_exprs,
    )


def _build_ridge_pipeline(examples: int) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=list(UNIT_CATEGORICAL_FEATURES),
        outputCol="categories",
        numFeatures=256,
    )
    assembler = VectorAssembler(
        inputCols=[*UNIT_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    regression = LinearRegression(
        labelCol="target", weightCol="weight", solver="normal", regParam=5 / examples
    )
    return Pipeline(stages=[hasher, assembler, regression])


SPEND_LEARNER = Learner(
    (*UNIT_NUMERIC_FEATURES, *UNIT_CATEGORICAL_FEATURES),
    _build_ridge_pipeline,
    lambda: col("prediction"),
    0.0,
)
