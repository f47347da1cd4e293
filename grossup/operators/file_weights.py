"""Design and calibration weights for external response files with configurable column names and codes."""

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from grossup import questionnaire as q
from grossup.functions.sql import all_of, any_of, is_in, quoted
from grossup.functions.text import is_blank, read_flag, read_integer, normalise_formtype
from grossup.operators.frames import aggregate, join_skewed, with_columns
from grossup.operators.weights import (
    CALIBRATION_WEIGHT,
    DESIGN_WEIGHT,
    SAMPLE_AGGREGATES,
    WEIGHT_COLUMNS,
)
from grossup.sources.input_schemas import PARSE_ERRORS_COLUMN, InputSchema
from grossup.sources.schemas import require_columns

POPULATION_COLUMNS = ("uni_count", "uni_employment")


@dataclass(frozen=True)
class WeightColumns:
    """Mapping from each weighting input to its column name in the response file."""

    reference: str = "reference"
    instance: str = "instance"
    survey_year: str = "survey_year"
    survey_type: str = "survey_type"
    cellnumber: str = "cellnumber"
    selectiontype: str = "selectiontype"
    formtype: str = "formtype"
    status: str = "status"
    outlier: str = "outlier"
    employment: str = "employment"
    uni_count: str = "uni_count"
    uni_employment: str = "uni_employment"
    target: str = "q709"

    @property
    def key(self) -> tuple[str, ...]:
        return self.reference, self.instance, self.survey_year, self.survey_type

    @property
    def numbers(self) -> tuple[str, ...]:
        return self.employment, self.uni_count, self.uni_employment, self.target


class SampleCodes(NamedTuple):
    """Codes that identify the rows to weight (selection and form type) and the sample (statuses and instance)."""

    selectiontype: str = "P"
    formtype: str = q.SHORT_FORM
    statuses: tuple[str, ...] = q.CLEAR_STATUSES
    instance: int = 0


def parse_weighting_input(
    df: DataFrame,
    columns: WeightColumns = WeightColumns(),
    codes: SampleCodes = SampleCodes(),
) -> DataFrame:
    """Parse weighting inputs from string or typed columns, keeping the ``original`` row and its ``unreadable_cells``.

    Blank numbers become null. Rows with an unparseable number are excluded from the sample so that they cannot
    affect other rows' weights. A row is an outlier only if its flag parses as true. Raises an error listing any
    missing columns.
    """
    require_columns(df.columns, asdict(columns).values(), "the response file")
    string_exprs = {
        field: f"string({quoted(name)})" for field, name in asdict(columns).items()
    }
    numeric_schema = InputSchema(dict.fromkeys(columns.numbers, "number"))
    employment, population_count, population_employment, target = map(
        numeric_schema.values(df).get, columns.numbers
    )
    is_weighted = all_of(
        is_in(string_exprs["selectiontype"], [codes.selectiontype]),
        any_of(
            *(
                is_in(form, [codes.formtype])
                for form in (
                    string_exprs["formtype"],
                    normalise_formtype(string_exprs["formtype"]),
                )
            )
        ),
        f"NOT {is_blank(string_exprs['cellnumber'])}",
    )
    is_returned = all_of(
        is_in(string_exprs["status"], codes.statuses),
        is_in(read_integer(string_exprs["instance"]), [codes.instance]),
    )
    cell_fields = ", ".join(
        f"{string_exprs[field]} AS {field}"
        for field in ("survey_year", "survey_type", "cellnumber")
    )
    parsed = df.selectExpr(
        "struct(*) AS original",
        f"array({string_exprs['reference']}, {string_exprs['instance']}) AS row_key",
        f"struct({cell_fields}) AS cell",
        f"{is_weighted} AS weighted",
        f"{is_returned} AND {target} IS NOT NULL AS returned",
        f"{read_flag(string_exprs['outlier'])} <=> true AS outlier",
        f"{employment} AS employment",
        f"{population_count} AS uni_count",
        f"{population_employment} AS uni_employment",
        f"{numeric_schema.unreadable(df)} AS {PARSE_ERRORS_COLUMN}",
    )
    return with_columns(
        parsed, in_sample=f"weighted AND returned AND size({PARSE_ERRORS_COLUMN}) = 0"
    ).drop("returned")


def unreadable_numbers(
    parsed: DataFrame, columns: WeightColumns = WeightColumns()
) -> DataFrame:
    """Return one row per parse error, with the row key, ``column_name`` and raw ``text``."""
    return parsed.selectExpr(
        *(f"original.{quoted(name)}" for name in columns.key),
        f"inline({PARSE_ERRORS_COLUMN})",
    )


def sample_weights(parsed: DataFrame) -> DataFrame:
    """Compute the design and calibration weights, and their underlying counts, for each sampled ``cell``.

    Population values are the maximum across the cell's sample rows, and ``conflicting`` flags cells whose rows
    disagree. A weight defaults to 1 if the population value it needs is null in all of them.
    """
    population_aggs = {name: f"max({name})" for name in POPULATION_COLUMNS}
    has_conflict = " OR ".join(
        f"NOT min({name}) <=> max({name})" for name in POPULATION_COLUMNS
    )
    cells = aggregate(
        parsed.filter("in_sample"),
        ["cell"],
        SAMPLE_AGGREGATES | population_aggs,
        conflicting=has_conflict,
    )
    return with_columns(
        with_columns(cells, a_weight=DESIGN_WEIGHT),
        g_weight=f"coalesce({CALIBRATION_WEIGHT}, 1D)",
    )


def attach_file_weights(parsed: DataFrame, cell_weights: DataFrame) -> DataFrame:
    """Return the original rows with ``unreadable_columns`` and both weights. Rows with parse errors get null weights."""
    joined = join_skewed(
        parsed,
        cell_weights.select("cell", *WEIGHT_COLUMNS),
        ["cell"],
        ["row_key"],
        "left",
    )
    row = col("original").withField(
        "unreadable_columns", col(PARSE_ERRORS_COLUMN)["column_name"]
    )
    for weight in WEIGHT_COLUMNS:
        row_weight = when(expr("weighted AND NOT outlier"), col(weight))
        row = row.withField(
            weight, when(size(PARSE_ERRORS_COLUMN) == 0, coalesce(row_weight, lit(1.0)))
        )
    return joined.select(row.alias("row")).select("row.*")
