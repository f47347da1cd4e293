"""Staging with a caller-supplied schema that defines the wide table's columns and types."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from grossup.functions.sql import literal, quoted
from grossup.operators.frames import aggregate, project, union_all, with_columns
from grossup.operators.staging import (
    is_answer_for,
    attach_unit_columns,
    pivot_answers,
    question_code,
)
from grossup.questionnaire import OTHER_ANSWERS, ROW_KEY, UNIT_KEY
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN, InputSchema
from grossup.sources.schemas import require_columns
from grossup.sources.scratch import materialise

ANSWER_FIELDS = {"questioncode": "text", "response": "text", "createddate": "timestamp"}


class StagingResult(NamedTuple):
    """The wide table (``rows``), parse errors with their keys (``unreadable``) and missing schema columns (``absent``)."""

    rows: DataFrame
    unreadable: DataFrame
    absent: list[str]


def with_key_fields(schema: InputSchema, text_references: bool = False) -> InputSchema:
    """Return the schema with the unit and instance keys first, using default types unless it overrides them."""
    return InputSchema(
        {
            UNIT_KEY: "text" if text_references else "integer",
            "instance": "integer",
            **schema.types,
        }
    )


def stage_by_schema(
    contributors: Sequence[DataFrame],
    responses: Sequence[DataFrame],
    schema: InputSchema,
) -> StagingResult:
    """Stage one row per unit and instance, with exactly the columns of ``schema``, which must include both keys.

    Each input is a sequence of batches, unioned by column name. A column found in any contributors batch is
    unit-level, and takes the maximum value if there are several. Otherwise, a column named ``q`` plus a code takes
    that question's earliest non-null answer. Casting happens after that selection, so an unparseable answer becomes
    null and does not fall back to a later one. Records with a blank or unparseable unit key are excluded from ``rows``.
    """
    contributor_columns = {name for batch in contributors for name in batch.columns}
    require_columns(contributor_columns, [UNIT_KEY], "contributors")
    require_columns(
        {name for batch in responses for name in batch.columns},
        [*ROW_KEY, *ANSWER_FIELDS],
        "responses",
    )
    non_key_columns = [name for name in schema.types if name not in ROW_KEY]
    question_columns = [
        name
        for name in non_key_columns
        if name.startswith("q") and name not in contributor_columns
    ]
    unit_columns = [name for name in non_key_columns if name not in question_columns]

    contributors_df = materialise(
        _cast_and_union(contributors, schema.only([UNIT_KEY, *unit_columns])),
        "typed_contributors",
    )
    max_exprs = {name: f"max({quoted(name)})" for name in unit_columns}
    units_df = (
        aggregate(contributors_df, [UNIT_KEY], max_exprs)
        if max_exprs
        else contributors_df.select(UNIT_KEY).distinct()
    )

    answers_df = _cast_and_union(
        responses, InputSchema({**schema.only(ROW_KEY).types, **ANSWER_FIELDS})
    )
    pivoted_df = pivot_answers(
        answers_df.dropna(subset=UNIT_KEY), (), others=is_answer_for(question_columns)
    )
    answer_exprs = {
        name: f"{OTHER_ANSWERS}[{literal(question_code(name))}]"
        for name in question_columns
    }
    typed_df = schema.only([*ROW_KEY, *question_columns]).cast(
        project(pivoted_df, [*ROW_KEY, *question_columns], **answer_exprs)
    )

    answered_codes = {
        code
        for (code,) in pivoted_df.selectExpr(f"explode(map_keys({OTHER_ANSWERS}))")
        .distinct()
        .collect()
    }
    present_columns = contributor_columns.union(
        name for name in question_columns if question_code(name) in answered_codes
    )
    parsed_dfs = (with_columns(contributors_df, instance="NULL"), answers_df, typed_df)
    return StagingResult(
        rows=project(
            attach_unit_columns(
                typed_df.drop(PARSE_ERRORS_COLUMN), units_df.dropna(subset=UNIT_KEY)
            ),
            list(schema.types),
        ),
        unreadable=union_all(
            *(
                df.selectExpr(*ROW_KEY, f"inline({PARSE_ERRORS_COLUMN})")
                for df in parsed_dfs
            )
        ),
        absent=[name for name in non_key_columns if name not in present_columns],
    )


def _cast_and_union(batches: Sequence[DataFrame], schema: InputSchema) -> DataFrame:
    return reduce(DataFrame.union, map(schema.cast, batches))
