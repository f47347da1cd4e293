"""Stage a snapshot: pivot its long-format answers into typed rows with one column per question."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, isnull, lit, try_divide

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions.codes import PERIOD_YEAR, ROW_POSTCODE, SURVEY_TYPE
from grossup.functions.predicates import NONPROFIT
from grossup.functions.sql import is_in
from grossup.functions.text import (
    is_blank,
    read_day_first_date,
    read_number,
    standard_postcode,
    whole,
)
from grossup.operators.frames import (
    aggregate,
    create_literal_df,
    held,
    project,
    union_all,
    with_columns,
)
from grossup.operators.lookups import add_local_area
from grossup.operators.units import (
    LATER_SLICES,
    SLICE_EXPR,
    SLICE_KEY,
    replicate_by_slice,
    head_row_struct,
    join_summary,
    summarise_units,
    with_later_slices,
)
from grossup.questionnaire import OTHER_ANSWERS, ROW_KEY, UNIT_KEY
from grossup.sources.scratch import materialise
from grossup.sources.sizes import is_small, materialize_subset, estimate_sort_partitions

CANONICAL_NAMES = {"survey": "survey_type", "period": "survey_year"}

# Aggregate expression that picks the earliest answer to a question, breaking ties by the smallest response text.
EARLIEST_ANSWER = "min(struct(createddate, response))"

# Row keys with more answers than this are treated as skewed and deduplicated before the pivot's shuffle.
MOST_ANSWERS_GATHERED = 1000
CROWDED = f"answer_count > {MOST_ANSWERS_GATHERED}"
ROW_BUCKET = f"pmod(xxhash64({', '.join(ROW_KEY)}), 4096)"

RECORD_COUNTS = ("contributor_records", "response_records", "unplaced_responses")
ROW_COUNTS = ("response_records", "contributor_records")


def question_code(column: str) -> str:
    return column.removeprefix("q")


def is_answer_for(columns: Iterable[str]) -> str:
    """Return a SQL predicate matching answers to the questions in ``columns``."""
    return is_in("questioncode", map(question_code, columns))


def get_earliest_answers(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per unit and non-null instance, with each question's earliest non-null answer as a string.

    This is a single aggregation, so it supports streaming, but it evaluates every answer against every question.
    """
    encoded_df = with_columns(
        responses.filter("instance IS NOT NULL"), code=_question_code_expr(columns)
    )
    earliest_exprs = {
        name: f"{EARLIEST_ANSWER} FILTER (WHERE code = {question_code(name)})"
        for name in columns
    }
    return aggregate(
        encoded_df,
        ROW_KEY,
        {name: f"({expr}).response" for name, expr in earliest_exprs.items()},
    )


def pivot_answers(
    responses: DataFrame,
    columns: Sequence[str] = q.ANSWER_COLUMNS,
    others: str | None = None,
) -> DataFrame:
    """Pivot the earliest answer to each question into a typed column.

    Unlike ``get_earliest_answers``, the cost per answer doesn't grow with the number of questions: each row's answers
    are collected into an array in a single shuffle, and the earliest per question is picked from that array.
    The result is materialised, so the answers are not scanned again.

    Answers to any other questions that match the predicate ``others`` are kept unchanged in ``other_answers``.
    """
    encoded_df = _encode_answers(
        responses, columns, others, _count_answers_per_row(responses)
    )
    if num_partitions := estimate_sort_partitions(encoded_df):
        encoded_df = encoded_df.repartition(num_partitions, *ROW_KEY)
    return materialise(
        _expand_answer_columns(_collect_answers(encoded_df, ROW_KEY), columns), "forms"
    )


def _count_answers_per_row(responses: DataFrame) -> DataFrame:
    return aggregate(
        responses.filter("instance IS NOT NULL"), ROW_KEY, answer_count="count(*)"
    )


def _encode_answers(
    responses: DataFrame,
    columns: Sequence[str],
    others: str | None,
    answer_counts: DataFrame,
) -> DataFrame:
    """Add ``code`` and, if ``others`` is set, ``other_code`` to the answers, and deduplicate skewed row keys.

    ``answer_counts`` must include at least the skewed row keys.
    """
    code_exprs = {"code": _question_code_expr(columns)}
    if others:
        code_exprs["other_code"] = (
            f"if({others} AND NOT {is_answer_for(columns)} AND response IS NOT NULL, questioncode, NULL)"
        )
    encoded_df = with_columns(responses.filter("instance IS NOT NULL"), code_exprs)
    return _deduplicate_skewed_answers(
        encoded_df, [*ROW_KEY, *code_exprs], answer_counts.filter(CROWDED)
    )


def _collect_answers(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each row's answers into parallel ``codes`` and ``texts`` arrays, sorted by code and then precedence."""
    collect_exprs = {"answers": _sorted_answers_expr("code", where="code <> 0")}
    output_exprs = {"codes": "answers.code", "texts": "answers.response"}
    if "other_code" in answers.columns:
        collect_exprs[OTHER_ANSWERS] = _sorted_answers_expr(
            "other_code", where="other_code IS NOT NULL"
        )
        output_exprs[OTHER_ANSWERS] = _first_by_code_expr(
            OTHER_ANSWERS, "answer.response"
        )
    count_exprs = _record_count_aggregates(answers)
    return project(
        aggregate(answers, keys, collect_exprs | count_exprs),
        [*keys, *count_exprs, *output_exprs],
        **output_exprs,
    )


def _record_count_aggregates(df: DataFrame) -> dict[str, str]:
    """Return aggregate expressions that sum any count columns added to ``df`` by ``with_record_counts``."""
    return {name: f"sum({name})" for name in held(df, ROW_COUNTS)}


def _expand_answer_columns(
    collected_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``codes`` and ``texts`` with one typed column per question, using the first text for each code."""
    leading_columns = [
        name
        for name in collected_df.columns
        if name not in ("codes", "texts", OTHER_ANSWERS)
    ]
    output_columns = [*leading_columns, *columns, *held(collected_df, [OTHER_ANSWERS])]
    text_exprs = {
        name: f"get(texts, int(array_position(codes, {question_code(name)})) - 1)"
        for name in columns
    }
    cast_exprs = {name: _cast_answer(name, name, read_number(name)) for name in columns}
    return project(
        project(collected_df, output_columns, **text_exprs),
        output_columns,
        **cast_exprs,
    )


def _deduplicate_skewed_answers(
    answers: DataFrame, question_key: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Keep only the earliest answer per question for ``skewed_keys``, which have too many answers to collect.

    Skewed keys are matched by hash bucket, so the list collected to the driver stays small however many there are.
    """
    count_exprs = _record_count_aggregates(answers)
    answers = answers.select(*question_key, "createddate", "response", *count_exprs)
    buckets = [
        bucket for (bucket,) in skewed_keys.selectExpr(ROW_BUCKET).distinct().collect()
    ]
    if not buckets:
        return answers
    is_skewed = is_in(ROW_BUCKET, buckets)
    earliest_df = aggregate(
        answers.filter(is_skewed), question_key, count_exprs, earliest=EARLIEST_ANSWER
    )
    return answers.filter(f"NOT {is_skewed}").unionByName(
        earliest_df.select(*question_key, "earliest.*", *count_exprs)
    )


def _sorted_answers_expr(code: str, where: str) -> str:
    """Return an aggregate expression that collects answers sorted by ``code``, creation date and response text."""
    return f"sort_array(collect_list(if({where}, struct({code} AS code, createddate, response), NULL)))"


def _first_by_code_expr(answers: str, value_expr: str) -> str:
    """Return a SQL map from each code in the sorted ``answers`` array to ``value_expr`` of its first ``answer``."""
    first_answers = f"filter({answers}, (answer, place) -> NOT answer.code <=> get({answers}, place - 1).code)"
    return f"map_from_entries(transform({first_answers}, answer -> named_struct('key', answer.code, 'value', {value_expr})))"


def _question_code_expr(columns: Sequence[str]) -> str:
    """Return SQL for the integer question code. Unselected and null answers map to 0 so their row is not dropped."""
    return (
        f"if({is_answer_for(columns)} AND response IS NOT NULL, int(questioncode), 0)"
    )


def _cast_answer(column: str, text: str, number: str) -> str:
    return {"string": text, "double": number, "bigint": whole(number)}[
        q.ANSWER_TYPES[column]
    ]


def assemble_responses(
    contributors: DataFrame,
    responses: DataFrame,
    columns: Sequence[str] = q.ANSWER_COLUMNS,
    keep_others: bool = False,
    read_once: bool = False,
) -> DataFrame:
    """Pivot the answers and join their unit's columns, adding a null-instance row for each contributor with no answers.

    With ``keep_others``, answers to all other questions are kept in ``other_answers``. Set ``read_once`` if the result
    is read only once: the pivot is then not materialised, and the answers are shuffled once, directly on the join key.
    """
    units = _deduplicate_units(contributors)
    others = "true" if keep_others else None
    if read_once:
        skewed_keys = materialise(
            _count_answers_per_row(responses).filter(f"{CROWDED} OR {SLICE_EXPR} > 0"),
            "unusual_rows",
        )
        encoded_df = _encode_answers(responses, columns, others, skewed_keys)
        num_partitions = estimate_sort_partitions(
            encoded_df, contributors.select(UNIT_KEY, *q.UNIT_COLUMNS)
        )
        encoded_df, replicated_units = _copartition_by_slice(
            encoded_df, units, num_partitions, extent=skewed_keys
        )
        rows = _expand_answer_columns(
            _join_by_slice(
                _collect_answers(encoded_df, [*SLICE_KEY, "instance"]), replicated_units
            ),
            columns,
        )
    else:
        rows = attach_unit_columns(pivot_answers(responses, columns, others), units)
    answer_columns = (*columns, *held(rows, [OTHER_ANSWERS]))
    count_exprs = (f"coalesce({name}, 0L) AS {name}" for name in held(rows, ROW_COUNTS))
    return rows.selectExpr(
        *ROW_KEY,
        f"{SURVEY_TYPE} AS survey_type",
        *q.UNIT_COLUMNS,
        *answer_columns,
        *count_exprs,
    )


def _deduplicate_units(contributors: DataFrame) -> DataFrame:
    columns = (UNIT_KEY, *q.UNIT_COLUMNS)
    count_exprs = _record_count_aggregates(contributors)
    return (
        aggregate(contributors, columns, count_exprs)
        if count_exprs
        else contributors.select(*columns).distinct()
    )


def attach_unit_columns(pivoted_df: DataFrame, units: DataFrame) -> DataFrame:
    """Join pivoted rows to ``units`` (one row per unit), adding a null-instance row for each unmatched unit."""
    return _join_by_slice(
        *_copartition_by_slice(
            pivoted_df, units, estimate_sort_partitions(pivoted_df), extent=pivoted_df
        )
    )


def _copartition_by_slice(
    rows: DataFrame, units: DataFrame, num_partitions: int | None, extent: DataFrame
) -> list[DataFrame]:
    """Salt ``rows``, replicate ``units`` for each ``slice``, and repartition both on the salted join key.

    ``extent`` is a subset of the row keys that must include every key outside the first slice.
    """
    units_with_slices = with_later_slices(units, extent).withColumn(
        "has_one_slice", isnull(LATER_SLICES)
    )
    join_sides = with_columns(rows, slice=SLICE_EXPR), replicate_by_slice(
        units_with_slices
    )
    return [
        (
            df.repartition(num_partitions, *SLICE_KEY)
            if num_partitions
            else df.repartition(*SLICE_KEY)
        )
        for df in join_sides
    ]


def _join_by_slice(rows: DataFrame, copies: DataFrame) -> DataFrame:
    if "response_records" in rows.columns:
        # If a unit has conflicting records, each distinct version gets the unit's total record count.
        unit_window = f"OVER (PARTITION BY {', '.join(SLICE_KEY)})"
        copies = with_columns(
            copies,
            {
                name: f"{sum_expr} {unit_window}"
                for name, sum_expr in _record_count_aggregates(copies).items()
            },
        )
    joined_df = rows.join(copies, list(SLICE_KEY), "full")
    # A multi-slice unit has answers even if its first slice is unmatched, so it needs no null-instance row.
    return joined_df.filter("instance IS NOT NULL OR has_one_slice").drop(
        "slice", "has_one_slice"
    )


def assemble_by_year(
    contributors: DataFrame,
    responses: DataFrame,
    columns: Sequence[str] = q.ANSWER_COLUMNS,
    read_once: bool = False,
) -> DataFrame:
    """Run ``assemble_responses`` on multi-year inputs, joining answers to contributors only within the same year."""
    composite_key = {UNIT_KEY: f"struct({PERIOD_YEAR} AS year, {UNIT_KEY} AS unit)"}
    contributors = with_columns(contributors, composite_key)
    responses = with_columns(responses, composite_key)
    rows = assemble_responses(contributors, responses, columns, read_once=read_once)
    return with_columns(rows, {UNIT_KEY: f"{UNIT_KEY}.unit"})


def filter_by_survey_type(responses: DataFrame, survey_type: str) -> DataFrame:
    """Keep the rows of units in the given survey, based on the legal status in each unit's head row.

    There are few non-profits, so both surveys are selected by a semi or anti join against them.
    """
    units = summarise_units(responses, head=head_row_struct(["legalstatus"])).select(
        UNIT_KEY, LATER_SLICES, "head.*"
    )
    nonprofits = materialize_subset(
        units.filter(NONPROFIT).drop("legalstatus"), "nonprofits"
    )
    join_type = {q.BUSINESS: "anti", q.NONPROFIT: "semi"}[survey_type]
    return join_summary(responses.filter(isnotnull(UNIT_KEY)), nonprofits, join_type)


def harmonise_postcodes(
    rows: DataFrame, postcode_directory: DataFrame | None
) -> DataFrame:
    """Add ``postcodes_harmonised`` and standardise ``q601``. Without a directory, every postcode is accepted."""
    if postcode_directory is None:
        harmonised_df = rows.withColumn("postcodes_harmonised", F.expr(ROW_POSTCODE))
    else:
        harmonised_df = (
            add_local_area(rows, postcode_directory)
            .drop("itl")
            .withColumnRenamed("postcode", "postcodes_harmonised")
        )
    return with_columns(
        harmonised_df, q601=standard_postcode("q601"), q601_as_typed="q601"
    )


def stage_responses(
    contributors: DataFrame,
    responses: DataFrame,
    postcode_directory: DataFrame | None,
    keep_others: bool = False,
) -> DataFrame:
    """Combine ``assemble_responses`` and ``harmonise_postcodes``. Materialise the result before reusing it.

    If the directory is large, the snapshot's distinct postcodes are anti-joined against it. When the unmatched
    postcodes are small enough, they are broadcast to avoid shuffling the wide rows.
    """
    rows = assemble_responses(
        contributors, responses, keep_others=keep_others, read_once=True
    )
    if postcode_directory is None or is_small(postcode_directory):
        return harmonise_postcodes(rows, postcode_directory)
    raw_postcodes = (
        responses.filter(is_answer_for(["q601"]))
        .select("response")
        .union(contributors.select("referencepostcode"))
    )
    distinct_postcodes = raw_postcodes.selectExpr(
        f"{standard_postcode('response')} AS pcd2"
    ).distinct()
    unmatched_df = materialise(
        distinct_postcodes.join(postcode_directory.hint("merge"), "pcd2", "anti"),
        "unlisted_postcodes",
    )
    if not is_small(unmatched_df):
        return harmonise_postcodes(materialise(rows, "assembled"), postcode_directory)
    flagged_df = harmonise_postcodes(rows, None).join(
        broadcast(unmatched_df), F.expr("postcodes_harmonised = pcd2"), "left"
    )
    return with_columns(
        flagged_df, postcodes_harmonised="if(pcd2 IS NULL, postcodes_harmonised, NULL)"
    ).drop("pcd2")


def unlisted_postcodes(rows: DataFrame, postcode_directory: DataFrame) -> DataFrame:
    """Return the rows whose postcode is missing or not in the directory, with the raw postcode text."""
    postcodes_df = rows.selectExpr(
        *ROW_KEY,
        "formtype",
        "legalstatus",
        "coalesce(q601, referencepostcode) AS incorrect_postcode",
        f"{ROW_POSTCODE} AS standard_postcode",
        "if(q601 IS NULL, 'referencepostcode', 'q601') AS postcode_source",
    )
    return (
        add_local_area(postcodes_df, postcode_directory, "standard_postcode")
        .filter("postcode IS NULL")
        .select(*postcodes_df.columns)
    )


def require_unambiguous_columns(rows: DataFrame, table_name: str) -> None:
    """Raise ``DataError`` if the year or type column exists under both its legacy and canonical names."""
    for legacy_name, canonical_name in CANONICAL_NAMES.items():
        if legacy_name in rows.columns and canonical_name in rows.columns:
            raise DataError(f"{table_name} has both {legacy_name} and {canonical_name}")


def standardise_column_names(rows: DataFrame) -> DataFrame:
    """Rename the year and type columns to the names used by the curated tables."""
    require_unambiguous_columns(rows, "the table")
    return rows.withColumnsRenamed(CANONICAL_NAMES)


def compute_response_rate(contributors: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a single row with the number of responding units, the number of units surveyed, and their ratio."""
    units = union_all(
        responses.select(UNIT_KEY).distinct().withColumn("answered", lit(True)),
        contributors.select(UNIT_KEY).distinct(),
    )
    counts = aggregate(
        units,
        [],
        responding_units="count_if(answered)",
        contributor_units="count_if(NOT answered)",
    )
    return counts.withColumn(
        "response_rate", try_divide("responding_units", "contributor_units")
    )


def records_by_file(contributors: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the contributor records, response records and null-instance (unstaged) responses per ``source_file``."""
    records = union_all(
        contributors.selectExpr("source_file", "true AS contributor_records"),
        responses.selectExpr(
            "source_file",
            "true AS response_records",
            "instance IS NULL AS unplaced_responses",
        ),
    )
    return aggregate(
        records, ["source_file"], {name: f"count_if({name})" for name in RECORD_COUNTS}
    )


def with_record_counts(
    contributors: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a record count column to both tables, which staging sums without an extra shuffle.

    Each staged row then has the ``response_records`` count for its key and ``contributor_records`` for its unit.
    """
    units = with_columns(
        contributors, contributor_records=f"if({UNIT_KEY} IS NULL, 0L, 1L)"
    )
    return units, with_columns(responses, response_records="1L")


def count_coercion_losses(contributors: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the blank, parseable and unparseable raw values for each numeric question and the birth date."""
    questions = (*q.NUMERIC_COLUMNS, "q201")
    answers = responses.filter(is_answer_for(questions)).withColumn(
        "number", F.expr(read_number("response"))
    )
    parse_results = union_all(
        answers.selectExpr(
            "concat('q', questioncode) AS field",
            f"{is_blank('response')} AS blank",
            f"if(questioncode = '201', {whole('number')}, number) IS NOT NULL AS readable",
        ),
        contributors.selectExpr(
            "'birthdate' AS field",
            f"{is_blank('birthdate')} AS blank",
            f"{read_day_first_date('birthdate')} IS NOT NULL AS readable",
        ),
        # Null placeholder rows keep unanswered questions in the output without affecting the counts.
        create_literal_df(
            responses.sparkSession,
            ["field", "blank", "readable"],
            [(field, None, None) for field in (*questions, "birthdate")],
        ),
    )
    return aggregate(
        parse_results,
        ["field"],
        value_rows="count(blank)",
        blank_rows="count_if(blank)",
        readable_rows="count_if(readable)",
        unreadable_rows="count_if(NOT blank AND NOT readable)",
    )
