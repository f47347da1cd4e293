"""Tests for staging with user-supplied schemas. The input files and their malformed values are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grossup import DataError, Settings
from grossup.plans.own_files import stage_with_schemas
from grossup.plans.staging import undeclared_questions
from grossup.sources.files import Location
from grossup.sources.input_schemas import InputSchema
from tests.forms import answer, unit
from tests.support import (
    get_export_path,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)

ANSWERS_CSV = """reference,instance,questioncode,response,createddate
1,0,211,5.5,2024-03-01
1,0,9001,1e3,2024-03-01
1,0,601,"",2024-03-01
1,0,713,4,2024-03-01
1,1,9001,many,2024-03-01
1,1,9001,7,2024-03-02
1,1,x.y,TRUE,2024-03-02
9,4,999,undeclared,2024-03-02
"""


@pytest.fixture
def schema_from(spark, tmp_path):
    def load_schema(files: dict[str, str | None]) -> InputSchema:
        for name, content in files.items():
            if content is not None:
                (tmp_path / name).write_text(content)
        return InputSchema.from_files(
            Location(spark, str(tmp_path / name)) for name in files
        )

    return load_schema


def test_first_column_definition_takes_precedence(schema_from):
    toml_text = 'c = "Flag"\n[a]\ntype = "date"\n[d]\nDeduced_Data_Type = "pd.NA"\nNullable = true\n[e]\ntype = "Int64"'
    schema = schema_from(
        {
            "first.csv": "column,type\nb,text\na,number\nb,integer\n",
            "second.toml": toml_text,
        }
    )
    assert list(schema.types.items()) == list(
        zip("bacde", ["text", "number", "flag", "blanked", "integer"])
    )


@pytest.mark.parametrize(
    "name, text, complaint",
    [
        ("gone.csv", None, "gone.csv does not exist"),
        ("void.csv", "", "void.csv is empty"),
        ("bare.csv", "column,type\n", "bare.csv is empty"),
        ("void.toml", "# nothing", "void.toml is empty"),
        ("broken.toml", "[a", "broken.toml is not valid TOML"),
        ("odd.csv", "column,type\na,money\n", "odd.csv has the type 'money'"),
        ("alike.csv", "column,type\nq1a,text\nq1A,text\n", "more than case: q1a, q1A"),
    ],
)
def test_invalid_schema_file_raises_descriptive_error(
    schema_from, name, text, complaint
):
    with pytest.raises(DataError, match=complaint):
        schema_from({"sound.csv": "column,type\nz,text\n", name: text})


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "integer",
            {
                " 12.0 ": 12,
                "-1e3": -1000,
                "+.0": 0,
                "5.": 5,
                str(2**53 + 1): 2**53 + 1,
                str(-(2**63)): -(2**63),
            },
            [
                "1.5",
                "1e-30",
                "1,200",
                str(2**63),
                "1e400",
                "9007199254740993.5",
                "NaN",
                "12d",
            ],
        ),
        ("number", {"-.5": -0.5, "1E2": 100.0}, ["£5", "Infinity", "1e999"]),
        ("flag", {" TRUE": True, "false": False}, ["1", "yes"]),
        (
            "date",
            {"29/02/2004": date(2004, 2, 29)},
            ["29/02/2003", "1/2/2003", "2003-02-01"],
        ),
    ],
)
def test_cast_is_strict_and_records_unparseable_values(
    spark, kind, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, None, "", "  "])}
    raw_df = make_df(
        spark,
        {"text": "string", "value": "string"},
        [{"text": text, "value": text} for text in expected],
    )
    typed_df = InputSchema({"text": "text", "value": kind}).cast(raw_df)
    assert dict(values(typed_df, "text", "value")) == expected
    assert values(typed_df.selectExpr("inline(unreadable_cells)")) == [
        ("value", text) for text in sorted(unreadable)
    ]


def test_files_with_different_columns_are_staged_end_to_end(spark, tmp_path):
    (tmp_path / "contributors.csv").mkdir()
    (tmp_path / "contributors.csv/march [1].csv").write_text(
        "reference,formtype,quarter\n1,0001,3\n2,0006,soon\n"
    )
    (tmp_path / "contributors.csv/april.csv").write_text(
        "founded on,reference\n03/02/1500,1\n31/02/2001,3\n"
    )
    (tmp_path / "contributors-late.parquet").mkdir()
    pq.write_table(
        pa.table({"reference": [4], "quarter": [2.0]}),
        tmp_path / "contributors-late.parquet/a.parquet",
    )
    pq.write_table(
        pa.table({"reference": [5], "formtype": [6]}),
        tmp_path / "contributors-late.parquet/b.parquet",
    )
    (tmp_path / "responses.csv").write_text(ANSWERS_CSV)
    (tmp_path / "responses-blank.csv").write_text(
        "questioncode,instance,reference\n211,3,2\n211,3,firm two\n"
    )
    (tmp_path / "units.csv").write_text(
        "column,type\nformtype,text\nquarter,integer\nfounded on,date\nq211,text\n"
    )
    answer_types = "formtype,integer q211,number q601,text q713,blanked q9001,integer qx.y,flag q5,number owner,text"
    (tmp_path / "answers.csv").write_text(
        "\n".join(["column,type", *answer_types.split()])
    )
    schema_paths = [str(tmp_path / "units.csv"), str(tmp_path / "answers.csv")]
    output_dir = tmp_path / "out"

    result = stage_with_schemas(
        spark, str(tmp_path), Settings(folder=str(output_dir)), schemas=schema_paths
    )
    non_null_values = [
        {name: value for name, value in zip(result.columns, row) if value is not None}
        for row in values(result)
    ]
    first_unit = {
        "reference": 1,
        "formtype": "0001",
        "quarter": 3,
        "founded on": date(1500, 2, 3),
    }
    assert non_null_values == [
        {**first_unit, "instance": 0, "q211": "5.5", "q9001": 1000},
        {**first_unit, "instance": 1, "qx.y": True},
        {"reference": 2, "instance": 3, "formtype": "0006"},
        {"reference": 3},
        {"reference": 4, "quarter": 2},
        {"reference": 5, "formtype": "6"},
        {"reference": 9, "instance": 4},
    ]
    assert (
        spark.read.parquet(str(output_dir / "tables/staged_under_schemas")).dtypes
        == result.dtypes
    )
    assert read_report(output_dir, "schema")["absent_columns"] == ["q5", "owner"]
    assert sorted(
        tuple(row.values())
        for row in read_export(get_export_path(output_dir, "unreadable_cells"))
    ) == [
        ("", "3", "reference", "firm two"),
        ("1", "1", "q9001", "many"),
        ("2", "", "quarter", "soon"),
        ("3", "", "founded on", "31/02/2001"),
    ]
    with pytest.raises(DataError, match="unreadable_cells: 3 rows"):
        stage_with_schemas(
            spark,
            str(tmp_path),
            Settings(strict=True, text_references=True),
            schemas=schema_paths,
        )


def test_draft_schema_is_fallback_for_user_schema_with_unprefixed_codes(
    spark, tmp_path
):
    answers = {
        "211": "5.5",
        "0211": "7",
        "9001": "012",
        "uses": "TRUE",
        'since, "about"': "31/01/2020",
    }
    data_dir = write_inputs(
        tmp_path,
        contributors=[unit(1)],
        responses=[answer(1, 0, *pair) for pair in answers.items()],
    )
    undeclared_questions(spark, data_dir, Settings(folder=str(tmp_path)))
    (tmp_path / "theirs.toml").write_text(
        '[211]\nDeduced_Data_Type = "float64"\n[9001]\nDeduced_Data_Type = "str"'
    )

    schema_paths = [
        str(tmp_path / "theirs.toml"),
        str(get_export_path(tmp_path, "draft_schema")),
    ]
    (staged_row,) = (
        stage_with_schemas(spark, data_dir, schemas=schema_paths)
        .drop("reference", "instance")
        .collect()
    )
    inferred_values = {"q0211": 7, "quses": True, 'qsince, "about"': date(2020, 1, 31)}
    assert staged_row.asDict() == {"q211": 5.5, "q9001": "012", **inferred_values}
