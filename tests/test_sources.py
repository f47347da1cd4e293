"""Tests for reading and writing files. The edge-case text and malformed files are synthetic."""

import csv
import gzip
import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grossup import DataError, Settings, SettingsError
from grossup.session import together
from grossup.sources import delimited
from grossup.sources.delimited import (
    read_csv_as_strings,
    read_csv,
    write_csv,
    write_labelled_csv,
)
from grossup.sources.inputs import InputTables
from grossup.sources.scratch import materialise, releasing_scratch, get_scratch_dir
from grossup.sources.sizes import is_small
from grossup.sources.workspace import Workspace
from tests.forms import unit
from tests.support import make_df, read_export, read_report, spark_settings, values

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'say "hi", go',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "007",
    "é😀",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "last, split",
    [("9,z", True), ('9,"a\nb"', False), ('9"x,"a\nb""', False), ("  ", False)],
)
def test_large_csv_is_split_if_each_line_is_a_record(
    spark, tmp_path, monkeypatch, line_end, last, split
):
    cells = [
        "",
        '""',
        " a ",
        '"say ""hi"", go"',
        "back\\",
        "#1",
        "é😀",
        '"' + '""x' * 5000 + '"',
    ]
    lines = [
        '\N{BYTE ORDER MARK}"no",text',
        *(f"{i},{cell}" for i, cell in enumerate(cells * 4)),
        "",
        "#,x",
        last,
    ]
    path = tmp_path / "large.csv"
    path.write_bytes(line_end.join(lines).encode())
    unsplit_rows = values(read_csv_as_strings(spark, str(path)), "no", "text")

    monkeypatch.setattr(delimited, "LARGE_FILE_BYTES", 10_000)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv_as_strings(spark, str(path))
        assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == split
        assert values(df, "no", "text") == unsplit_rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = {
        "text": "string",
        "amount": "double",
        "count": "bigint",
        "flag": "boolean",
        "moment": "timestamp",
    }
    non_null = {
        "amount": 0.1 + 0.2,
        "count": 2**62 + 1,
        "flag": False,
        "moment": datetime(2024, 2, 3, 4, 5, 6, 7, UTC),
    }
    df = make_df(
        spark,
        schema,
        [
            {"text": text, **fields}
            for text in EDGE_CASE_TEXTS
            for fields in (non_null, {})
        ],
    )
    write_csv(df, str(tmp_path / "out"))
    assert values(read_csv(spark, str(tmp_path / "out"), schema)) == values(df)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text(alphabet=' ,"\\\r\n\t#\x00aé'), min_size=30, max_size=60
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    schema = {"text": "string", "id": "bigint", "again": "string"}
    path = str(tmp_path_factory.mktemp("csv") / "out")
    df = make_df(
        spark,
        schema,
        [{"text": text, "id": n, "again": text} for n, text in enumerate(texts)],
    )
    write_csv(df, path)
    assert values(read_csv(spark, path, schema)) == values(df)


def test_csv_columns_are_read_by_name_and_invalid_values_become_null(spark, tmp_path):
    path = tmp_path / "theirs.csv"
    path.write_bytes('﻿extra,211,Ref\r\nx,"1,200.5",0042\r\ny,lots,7.0\r\n'.encode())
    df = read_csv(
        spark,
        str(path),
        {"reference": "bigint", "q211": "double"},
        {"Ref": "reference", "211": "q211"},
    )
    assert values(df) == [(7, None), (42, 1200.5)]
    with pytest.raises(DataError, match="lacks required columns: q305"):
        read_csv(spark, str(path), {"extra": "string", "q305": "double"})
    with pytest.raises(DataError, match="absent.csv does not exist"):
        read_csv(spark, str(tmp_path / "absent.csv"), {})


def test_unparseable_reference_raises_instead_of_merging_units(spark, tmp_path):
    (tmp_path / "unit_owners.csv").write_text("ruref,ultfoc\n1,FR\nfirm two,DE\n")
    with pytest.raises(Exception, match="ruref is not a whole number: firm two"):
        InputTables(spark, str(tmp_path))["unit_owners"].collect()


def test_sorted_export_is_ordered_across_files_with_nulls_last(
    spark, tmp_path, at_scale
):
    df = spark.range(500).selectExpr("nullif(499 - id, 7) AS key", "'x' AS other")
    write_csv(df, str(tmp_path / "out"), order=["key"])
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert [row["key"] for row in read_export(tmp_path / "out")] == [
        *(str(n) for n in range(500) if n != 7),
        "",
    ]


def test_every_labelled_csv_part_has_label_row_above_header(spark, tmp_path):
    df = spark.range(30, numPartitions=3).selectExpr("id AS q1", "double(NULL) AS q2")
    write_labelled_csv(df, str(tmp_path / "out"), {"q1": "First, in full"})
    files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in (tmp_path / "out").glob("part-*")
    ]
    assert len(files) >= 3 and all(
        lines[:2] == [["First, in full", "q2"], ["q1", "q2"]] for lines in files
    )
    assert sorted(int(line[0]) for lines in files for line in lines[2:]) == list(
        range(30)
    )


def test_input_tables_accept_csv_and_report_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "unit_owners.csv").write_text("ultfoc,ruref\nFR,1\n")
    spark.range(1).toDF("cell_no").write.parquet(
        str(tmp_path / "cell_universe.parquet")
    )
    inputs = InputTables(spark, str(tmp_path))
    assert values(inputs["unit_owners"]) == [(1, "FR")]
    with pytest.raises(
        DataError,
        match="cell_universe lacks required columns: uni_count, uni_employment",
    ):
        inputs["cell_universe"]
    with pytest.raises(DataError, match="table backdata is missing"):
        inputs["backdata"]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialised = materialise(spark.range(10))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialised.inputFiles()
    )
    assert is_small(materialised) and not is_small(spark.range(10))


def test_step_releases_only_its_own_unneeded_scratch_tables(spark):
    upstream = materialise(spark.range(3), "released_never")

    @releasing_scratch
    def run_step():
        (intermediate,) = together(
            spark, lambda: materialise(upstream, "released_halfway")
        )
        return materialise(intermediate, "released_result")

    assert run_step().count() == 3
    remaining = Path(get_scratch_dir(spark)).glob("grossup/scratch/released_*")
    assert sorted(folder.name.partition("-")[0] for folder in remaining) == [
        "released_never",
        "released_result",
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_rejected_rows_are_reported_and_raise_only_in_strict_mode(spark, tmp_path):
    Workspace(spark, Settings(folder=str(tmp_path))).reject(
        "faults", spark.range(3), largest="max(id)"
    )
    assert read_report(tmp_path, "faults") | {"path": None} == {
        "row_count": 3,
        "largest": 2,
        "path": None,
    }
    strict_workspace = Workspace(spark, Settings(folder=str(tmp_path), strict=True))
    strict_workspace.reject("none", spark.range(0))
    with pytest.raises(DataError, match="faults: 3 rows"):
        strict_workspace.reject("faults", spark.range(3))
    assert len(read_export(tmp_path / "files-2" / "2023_faults_24-10-01_v2.csv")) == 3


@pytest.mark.parametrize("labels", [None, {"id": "Number"}])
def test_only_exports_from_large_tables_are_compressed(
    spark, tmp_path, monkeypatch, labels
):
    df = materialise(
        spark.range(3000, numPartitions=1).selectExpr("id", "'two\\nlines' AS text")
    )

    def export(**overrides):
        workspace = Workspace(spark, Settings(folder=str(tmp_path), **overrides))
        return sorted(Path(workspace.export("rows", df, labels=labels)).glob("part-*"))

    plain = export()
    monkeypatch.setattr("grossup.sources.workspace.PLAIN_EXPORT_BYTES", 1000)
    gzipped = export()
    opted_out = export(compress_large_exports=False)
    assert [
        {file.suffix for file in files} for files in (plain, gzipped, opted_out)
    ] == [{".csv"}, {".gz"}, {".csv"}]
    assert [gzip.decompress(file.read_bytes()) for file in gzipped] == [
        file.read_bytes() for file in plain
    ]
    assert values(read_csv_as_strings(spark, str(gzipped[0].parent))) == values(
        read_csv_as_strings(spark, str(plain[0].parent))
    )
