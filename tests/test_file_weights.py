"""Test weighting a file with custom column names. All responses and malformed values are synthetic."""

from dataclasses import fields

import pytest

from grossup import DataError, Settings
from grossup.cli import build_parser, read_job_options
from grossup.operators.file_weights import SampleCodes, WeightColumns
from grossup.plans.own_files import weight_table
from tests.support import get_export_path, read_export, read_report, values

ROLES = [field.name for field in fields(WeightColumns)]
DEFAULT_ROW = dict(
    zip(
        ROLES,
        [
            "",
            "0",
            "2023",
            "business",
            "A",
            "P",
            "0006",
            "Clear",
            "false",
            "10",
            "21",
            "500",
            "1",
        ],
    )
)

# Each case is (overrides to DEFAULT_ROW, expected weights). Cell A's sample is the first three rows, so
# a = (21 - 1) / (3 - 1) and g = (500 - 100) / (10 * 20).
CASES = [
    ({"employment": " 2e1 "}, (10, 2)),
    ({"employment": " ", "formtype": "6"}, (10, 2)),
    ({"employment": "100", "outlier": "TRUE"}, (1, 1)),
    ({"employment": "n/a"}, (None, None)),
    ({"uni_count": "lots", "target": '"1,200"'}, (None, None)),
    ({"uni_employment": "NaN", "selectiontype": "C"}, (None, None)),
    ({"target": ""}, (10, 2)),
    ({"status": "Form sent out", "outlier": ""}, (10, 2)),
    ({"instance": "1"}, (10, 2)),
    ({"formtype": "0001"}, (1, 1)),
    ({"cellnumber": ""}, (1, 1)),
    ({"cellnumber": "B", "target": ""}, (1, 1)),
    ({"cellnumber": "C", "uni_count": "", "uni_employment": ""}, (1, 1)),
    ({"survey_year": "", "uni_count": "5"}, (5, 10)),
]


def write_input_csv(input_dir, column_names: WeightColumns) -> str:
    lines = [[getattr(column_names, role) for role in ROLES] + ["cell"]]
    lines += [
        [*(DEFAULT_ROW | overrides | {"reference": f"{i:03}"}).values(), "kept"]
        for i, (overrides, _) in enumerate(CASES)
    ]
    (input_dir / "theirs.csv").write_text("\n".join(map(",".join, lines)))
    return str(input_dir / "theirs.csv")


@pytest.mark.parametrize(
    "names",
    [
        WeightColumns(),
        WeightColumns(
            reference="Ref. no",
            employment="uni_count",
            uni_count="employment",
            target="709",
        ),
    ],
)
def test_unparseable_numbers_are_reported_and_do_not_affect_other_weights(
    spark, tmp_path, names
):
    settings = Settings(folder=str(tmp_path))
    result = weight_table(
        spark, "unused", settings, table=write_input_csv(tmp_path, names), names=names
    ).toArrow()
    assert values(result, names.reference, "cell", "a_weight", "g_weight") == [
        (f"{i:03}", "kept", *weights) for i, (_, weights) in enumerate(CASES)
    ]
    unparseable_cols = {
        reference: columns
        for reference, columns in values(result, names.reference, "unreadable_columns")
        if columns
    }
    count_and_target_cols = sorted([names.uni_count, names.target])
    assert unparseable_cols == {
        "003": [names.employment],
        "004": count_and_target_cols,
        "005": [names.uni_employment],
    }

    exported_rows = read_export(get_export_path(tmp_path, "unreadable_numbers"))
    assert {(row[names.reference], row["text"]) for row in exported_rows} == {
        ("003", "n/a"),
        ("004", "lots"),
        ("004", "1,200"),
        ("005", "NaN"),
    }
    assert read_report(tmp_path, "weighting_input") == {
        "row_count": 14,
        "unreadable": dict.fromkeys(names.numbers, 1),
    }


def test_sample_codes_are_configurable(spark, tmp_path):
    csv_path = write_input_csv(tmp_path, WeightColumns())
    weighted_df = weight_table(
        spark, "unused", table=csv_path, codes=SampleCodes(formtype="0001")
    )
    assert values(weighted_df.filter("a_weight <> 1"), "reference", "a_weight") == [
        ("009", 21)
    ]


def test_raises_on_missing_columns_or_strict_mode_parse_errors(spark, tmp_path):
    csv_path = write_input_csv(tmp_path, WeightColumns())
    with pytest.raises(DataError, match="unreadable_numbers: 4 rows"):
        weight_table(
            spark, "unused", Settings(folder=str(tmp_path), strict=True), table=csv_path
        )
    assert not (tmp_path / "tables").exists()
    with pytest.raises(DataError, match="lacks required columns: stratum, staff"):
        weight_table(
            spark,
            "unused",
            table=csv_path,
            names=WeightColumns(cellnumber="stratum", employment="staff"),
        )


def test_cli_parses_column_name_overrides():
    args = build_parser().parse_args(
        "weight_table in --table t.csv --names employment=staff target=709".split()
    )
    assert read_job_options(args) == {
        "table": "t.csv",
        "names": WeightColumns(employment="staff", target="709"),
    }
