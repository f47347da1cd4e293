"""Tests for staging snapshots from whole JSON documents. The valid and malformed documents are synthetic."""

import json

import pytest

from grossup import DataError, Settings
from grossup.plans.staging import stage_documents
from tests.forms import answer, unit
from tests.support import get_export_path, read_export, read_report, values

EMPTY_SNAPSHOT_JSON = '{"contributors": [], "responses": []}'
COMMENT = ' "007",\r\n\\ é😀 '


def test_documents_are_staged_together_and_record_counts_reconcile(spark, tmp_path):
    first = [
        answer(1, 0, 211, "9", day=5),
        answer(1, 0, 712, COMMENT) | {"extra": [1]},
        answer(1, None, 211, "3"),
    ]
    second = [
        answer(1, 0, 211, "4", day=2),
        answer(1, 0, 999, None),
        {"reference": 3, "instance": 1},
    ]
    documents = {
        "a.json": json.dumps(
            {"id": {"x": 1}, "responses": first, "contributors": [unit(1)]},
            default=str,
            indent=1,
        ),
        "b.json": "\N{BYTE ORDER MARK}"
        + json.dumps({"contributors": [], "responses": second}, default=str),
        "c.json": json.dumps(
            {"contributors": [unit(2), unit(1)], "responses": [answer(1, 1, 712, "")]},
            default=str,
        ),
        "d.json": EMPTY_SNAPSHOT_JSON,
    }
    (tmp_path / "snapshot").mkdir()
    for name, text in documents.items():
        (tmp_path / "snapshot" / name).write_text(text)

    result = stage_documents(
        spark, str(tmp_path), Settings(folder=str(tmp_path), check_postcodes=False)
    )
    columns = (
        "reference",
        "instance",
        "formtype",
        "q211",
        "q712",
        "response_records",
        "contributor_records",
    )
    assert values(result, *columns) == [
        (1, 0, "0001", 4.0, COMMENT, 4, 2),
        (1, 1, "0001", None, "", 1, 2),
        (2, None, "0001", None, None, 0, 1),
        (3, 1, None, None, None, 1, 0),
    ]
    loaded = spark.read.parquet(str(tmp_path / "tables/loaded/contributors"))
    lineage = loaded.selectExpr("right(source_file, 6)", "source_position", "reference")
    assert values(lineage) == [("a.json", 0, 1), ("c.json", 0, 2), ("c.json", 1, 1)]
    expected_counts = {
        "contributor_records": 3,
        "response_records": 7,
        "unplaced_responses": 1,
    }
    assert expected_counts.items() <= read_report(tmp_path, "records_by_file").items()


def test_records_are_counted_without_shuffling_staged_rows(
    spark, tmp_path, at_scale, capsys
):
    units = [
        *[unit(1)] * 3,
        unit(2),
        unit(2),
        unit(2, status="Check needed"),
        unit(3),
        unit(None),
    ]
    answers = [
        *[answer(1, 0, 211, "5")] * 1001,
        answer(1, 0, 999, None),
        answer(1, 500, 211, "6"),
    ]
    answers += [
        answer(2, 0, 211, "7"),
        answer(3, None, 211, "8"),
        *[answer(None, 1, 211, "9")] * 2,
    ]
    (tmp_path / "snapshot").mkdir()
    (tmp_path / "snapshot/all.json").write_text(
        json.dumps({"contributors": units, "responses": answers}, default=str)
    )

    result = stage_documents(
        spark, str(tmp_path), Settings(folder=str(tmp_path), check_postcodes=False)
    )
    assert values(
        result,
        "reference",
        "instance",
        "status",
        "q211",
        "response_records",
        "contributor_records",
    ) == [
        (1, 0, "Clear", 5.0, 1002, 3),
        (1, 500, "Clear", 6.0, 1, 3),
        (2, 0, "Check needed", 7.0, 1, 3),
        (2, 0, "Clear", 7.0, 1, 3),
        (3, None, "Clear", None, 0, 1),
        (None, 1, None, 9.0, 2, 0),
        (None, None, "Clear", None, 0, 0),
    ]
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_unparseable_field_is_reported_with_source_file_and_position(spark, tmp_path):
    answers = [answer(1, 0, 211, "n/a"), answer(1, "first", 211, "4")]
    document = {
        "contributors": [unit(1, employment="n/a", rusic=" ")],
        "responses": answers,
    }
    (tmp_path / "snapshot").mkdir()
    (tmp_path / "snapshot/march.json").write_text(json.dumps(document, default=str))

    with pytest.raises(DataError, match="unreadable_fields: 2 rows"):
        stage_documents(
            spark, str(tmp_path), Settings(folder=str(tmp_path), strict=True)
        )
    rows = read_export(get_export_path(tmp_path, "unreadable_fields"))
    assert all(row.pop("source_file").endswith("march.json") for row in rows)
    expected = [
        ("contributors", "0", "employment", "n/a"),
        ("responses", "1", "instance", "first"),
    ]
    assert sorted(tuple(row.values()) for row in rows) == expected
