"""Declared schemas of the input tables. Codes are read as strings to preserve leading zeros."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from grossup import questionnaire as q
from grossup.errors import DataError
from grossup.functions.sql import quoted
from grossup.functions.text import is_blank, parse_cell
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN, unreadable_cells

Schema = Mapping[str, str]


def columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


ROW_KEY_SCHEMA = columns_of_type("bigint", *q.ROW_KEY)
WIDE_RESPONSES_SCHEMA = {**ROW_KEY_SCHEMA, **q.UNIT_COLUMN_TYPES, **q.ANSWER_TYPES}
AUDIT_TRAIL_SCHEMA = {
    "createdby": "string",
    "createddate": "timestamp",
    "lastupdatedby": "string",
    "lastupdateddate": "timestamp",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "contributors": {
        "reference": "bigint",
        **q.UNIT_COLUMN_TYPES,
        **columns_of_type("string", "referencename", "birthdate"),
        "receiptdate": "timestamp",
        **AUDIT_TRAIL_SCHEMA,
    },
    "responses": {
        **ROW_KEY_SCHEMA,
        "period": "bigint",
        **columns_of_type(
            "string", "survey", "questioncode", "response", "adjustedresponse"
        ),
        **AUDIT_TRAIL_SCHEMA,
    },
    "frozen_responses": {**WIDE_RESPONSES_SCHEMA, "last_frozen": "string"},
    "backdata": {
        **ROW_KEY_SCHEMA,
        "period": "bigint",
        "status": "string",
        **columns_of_type("bigint", "formtype", "cellnumber"),
        **columns_of_type("string", "q200", "q201"),
        "pg_numeric": "bigint",
        "q601": "string",
        "q602": "double",
        "q604": "string",
        **columns_of_type("double", *q.VALUE_COLUMNS),
        **columns_of_type("string", "imp_class", "imp_marker"),
    },
    "ni_responses": {
        **columns_of_type("bigint", "ru_ref", "period_year", "current_sic"),
        **columns_of_type("string", "legal_status", "company_name", "company_postcode"),
        **columns_of_type("bigint", "ru_emp", "ru_turnover", "entref", "wowref"),
        **columns_of_type("string", "ult_foc", "q200"),
        "q201": "bigint",
        **columns_of_type("double", *q.MONEY_COLUMNS, *q.STAFF_QUESTIONS),
    },
    "analyst_edits": {
        "line_no": "bigint",
        **columns_of_type("string", "edit_file", "change_type"),
        "accept_changes": "boolean",
        "construction_type": "string",
        "force_imputation": "boolean",
        **WIDE_RESPONSES_SCHEMA,
    },
    "analyst_flags": {
        "line_no": "bigint",
        "flag_file": "string",
        **ROW_KEY_SCHEMA,
        "manual_outlier": "string",
        "auto_override_outlier_status": "boolean",
        "outlier_reason": "string",
        "manual_trim": "boolean",
        "cellnumber": "bigint",
        "formtype": "string",
    },
    "site_factors": {
        **ROW_KEY_SCHEMA,
        "survey_type": "string",
        "survey_year": "bigint",
        "site_id": "string",
        "site_proportion": "double",
    },
    "unit_owners": {"ruref": "bigint", "ultfoc": "string"},
    "postcode_directory": columns_of_type("string", "pcd2", "itl"),
    "cell_universe": columns_of_type(
        "bigint", "cell_no", "uni_count", "uni_employment"
    ),
    "code_lookups": {
        **columns_of_type("string", "mapper", "from_code", "to_code", "label"),
        "ranking": "bigint",
    },
}

UNIT_KEYS = ("reference", "ruref", "ru_ref")

# No result depends on these columns, so inputs may omit them.
OPTIONAL_COLUMNS = frozenset(
    "adjustedresponse createdby lastupdatedby lastupdateddate receiptdate referencename company_name".split()
)


def get_required_schema(table: str) -> Schema:
    """Return a table's schema without its optional columns."""
    return {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name not in OPTIONAL_COLUMNS
    }


def with_reference_type(schema: Schema, data_type: str) -> Schema:
    """Return ``schema`` with its unit reference columns typed as ``data_type``."""
    return {
        name: data_type if name in UNIT_KEYS else declared_type
        for name, declared_type in schema.items()
    }


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(
    actual_columns: Iterable[str], expected_columns: Iterable[str], input_name: str
) -> None:
    """Raise ``DataError`` if any required columns are missing, naming the input and each missing column."""
    present_or_optional = OPTIONAL_COLUMNS.union(actual_columns)
    missing = [
        column for column in expected_columns if column not in present_or_optional
    ]
    if missing:
        raise DataError(f"{input_name} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the declared columns, in order, cast to their declared types.

    Missing columns and unparseable values become null. Only an unparseable unit reference fails the
    job, because null keys would merge distinct units into one.
    """
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(
            f"{sql} AS {quoted(name)}"
            for name, sql in _build_cast_exprs(df, schema).items()
        )
    )


def conform_with_parse_errors(df: DataFrame, schema: Schema) -> DataFrame:
    """Like ``conform_to_schema``, but append ``unreadable_cells``, listing each row's strings that failed to parse."""
    exprs = _build_cast_exprs(df, schema)
    exprs[PARSE_ERRORS_COLUMN] = unreadable_cells(
        {name: exprs[name] for name in get_columns_to_parse(df, schema)}
    )
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in exprs.items()))


def get_columns_to_parse(df: DataFrame, schema: Schema) -> list[str]:
    """Return the string columns of ``df`` that ``schema`` declares as another type."""
    return [
        name
        for name, actual_type in df.dtypes
        if actual_type == "string" != schema.get(name, "string")
    ]


def _build_cast_exprs(df: DataFrame, schema: Schema) -> dict[str, str]:
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str, data_type: str) -> str:
        if name not in dtypes:
            return f"cast(NULL AS {data_type})"
        col = quoted(name)
        cast_expr = (
            parse_cell(col, data_type)
            if dtypes[name] == "string"
            else f"try_cast({col} AS {data_type})"
        )
        if name in UNIT_KEYS and dtypes[name] != data_type:
            error_expr = f"raise_error(concat('{name} is not a whole number: ', string({col}), '; see text_references'))"
            return f"coalesce({cast_expr}, if({is_blank(f'string({col})')}, NULL, {error_expr}))"
        return cast_expr

    return {
        name: build_cast_expr(name, data_type) for name, data_type in schema.items()
    }
