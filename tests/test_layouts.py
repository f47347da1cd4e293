"""Tests for exports with user-supplied layouts and comparisons of user-supplied tables."""

import csv

import pytest

from grossup import DataError, Settings
from grossup.plans.comparison import compare_stored_runs
from grossup.plans.storage import export_table
from grossup.sources.workspace import Workspace
from tests.support import (
    get_export_path,
    get_file_mtimes,
    make_df,
    read_export,
    read_report,
    values,
)

SCHEMA = {"site": "string", "spend": "double", "software": "double"}
ROWS = [
    {"site": "AB1  ", "spend": 5.0, "software": 2.0},
    {"site": "AB1  ", "software": 1.0},
    {"spend": 4.0},
]
LAYOUT_CSV = """name,source,label,add,subtract
place,site,Where
gross,spend,Sum,software
net,spend,Sum,,software
x,absent
"""


@pytest.fixture
def store(spark, tmp_path):
    def write_table(name, rows, schema=SCHEMA):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            ROWS,
            [
                ("AB1  ", 1.0, -1.0, None),
                ("AB1  ", 7.0, 3.0, None),
                (None, 4.0, 4.0, None),
            ],
        ),
        ([], []),
    ],
)
def test_layout_renames_orders_labels_and_derives_columns(
    spark, store, tmp_path, rows, expected
):
    (tmp_path / "theirs.csv").write_text(LAYOUT_CSV)
    settings = Settings(folder=str(tmp_path))
    result = export_table(
        spark,
        "unused",
        settings,
        layout=str(tmp_path / "theirs.csv"),
        table=store("table", rows),
    )
    assert values(result) == expected
    part_files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in get_export_path(tmp_path, "theirs").glob("part-*")
    ]
    assert part_files and all(
        records[:2] == [["Where", "Sum", "Sum", "x"], ["place", "gross", "net", "x"]]
        for records in part_files
    )


def test_export_loads_layout_from_layout_folder(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("name,source\nTwice,doubled\n")
    (tmp_path / "faulty.csv").write_text("name,source\na,id\nA,id\n")
    workspace = Workspace(
        spark, Settings(folder=str(tmp_path), layout_folder=str(tmp_path))
    )
    df = spark.range(4).selectExpr(
        "3 - id AS id", "id * 2 AS doubled", "if(id < 3, 'GB', 'NI') AS scope"
    )
    path = workspace.export("extract", df, order=["id"], split_by=["scope"])
    assert read_export(f"{path}/scope=GB") == [
        {"Twice": "4"},
        {"Twice": "2"},
        {"Twice": "0"},
    ]
    assert list(read_export(workspace.export("another", df))[0]) == df.columns
    with pytest.raises(DataError, match="each name once"):
        workspace.export("faulty", df)


def test_partitioned_export_with_layout_reports_all_rows(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("name,source\nNumber,id\n")
    workspace = Workspace(
        spark, Settings(folder=str(tmp_path), layout_folder=str(tmp_path))
    )
    df = spark.range(4).selectExpr("id", "id % 2 AS scope")
    report = workspace.report_rows(
        "extract", df, split_by=["scope"], control_total="sum(id)"
    )
    assert (report["row_count"], report["control_total"]) == (4, 6)


def test_stored_tables_are_compared_by_sum_per_key(spark, store, tmp_path):
    old_path = store("old", [*ROWS, {"site": "gone"}])
    new_rows = [
        {"site": "AB1  ", "spend": 5.0005},
        {"spend": 3.0},
        {"spend": 3.0},
        {"site": "ab1  ", "spend": 1.0},
    ]
    new_path = store("new", new_rows, {"site": "string", "spend": "double"})
    mtimes_before = get_file_mtimes(tmp_path)
    options = {"old": old_path, "new": new_path, "keys": ["site"], "value": "spend"}
    assert values(
        compare_stored_runs(spark, "unused", Settings(folder=str(tmp_path)), **options)
    ) == [
        ("AB1  ", 2, 1, 5.0, 5.0005, "same"),
        ("ab1  ", 0, 1, None, 1.0, "new_only"),
        ("gone", 1, 0, 0.0, None, "old_only"),
        (None, 1, 2, 4.0, 6.0, "different"),
    ]
    assert read_report(tmp_path, "columns_in_one_run") == {
        "old_only": ["software"],
        "new_only": [],
    }
    assert read_report(tmp_path, "run_comparison")["different"] == 1
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    with pytest.raises(DataError, match="new lacks required columns: software"):
        compare_stored_runs(spark, "unused", **options | {"value": "software"})
    with pytest.raises(DataError, match="absent does not exist"):
        compare_stored_runs(
            spark, "unused", **options | {"old": str(tmp_path / "absent")}
        )


@pytest.mark.parametrize("label", ["", "A label"])
@pytest.mark.parametrize(
    "columns",
    [["site"], ["spend"], ["absent"], ["site", "note"], ["codes"], ["codes", "nested"]],
)
def test_layout_export_preserves_all_rows(spark, tmp_path, columns, label):
    """Cover rows that are all null, contain only whitespace, match the header, or have nested values."""
    source_df = spark.sql(
        """SELECT *, named_struct('at', timestamp'2024-02-03 04:05:06.000007Z', 'by', map(1, spend)) AS nested
           FROM VALUES (NULL, NULL, NULL, NULL), (NULL, NULL, NULL, array()), ('  ', '', 0.1D, array('a b', NULL, '"')),
                       ('site', 'note', 2D, array('')), ('A label', 'A label', 3D, array('x')),
                       ('#', NULL, NULL, NULL) AS cells(site, note, spend, codes)"""
    )
    source_df.repartition(2).write.parquet(str(tmp_path / "table"))
    (tmp_path / "theirs.csv").write_text(
        "name,source,label\n" + "".join(f"{c},{c},{label}\n" for c in columns)
    )
    paths = {"layout": str(tmp_path / "theirs.csv"), "table": str(tmp_path / "table")}
    result = export_table(spark, "unused", Settings(folder=str(tmp_path)), **paths)

    expected = source_df.selectExpr("*", "string(NULL) AS absent").select(*columns)
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.collect()))
    part_files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in get_export_path(tmp_path, "theirs").glob("part-*")
    ]
    assert [
        len(record) for records in part_files for record in records[2 if label else 1 :]
    ] == [len(columns)] * 6
