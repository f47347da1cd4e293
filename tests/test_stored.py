"""Check that stored tables are plain Parquet, are written atomically and retain replaced files."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from grossup import DataError, Settings, TableExistsError
from grossup.plans.storage import stage_table_backfill
from grossup.plans.storage_sql import STAGE_TABLE_BACKFILL
from grossup.sources.files import Location
from grossup.sources.stored import StoredTable
from tests.support import assert_same_rows, get_file_mtimes, make_df, run_sql, values

SCHEMA = {"year": "bigint", "kind": "string", "amount": "double"}


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Location(spark, str(tmp_path / "a table")))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in records]
    )


def test_partitioned_table_preserves_column_order_and_types(table, rows):
    original = rows((2023, "007", 1.0), (None, None, 2.0))
    stored = table.create(original, ["year", "kind"])
    assert stored.dtypes == original.dtypes and values(stored) == values(original)


def test_empty_table_can_be_read(table, rows):
    assert values(table.create(rows(), ["year"])) == []


def test_overwriting_existing_table_requires_replace_flag(table, rows):
    table.create(rows((2023, "a", 1.0)))
    with pytest.raises(TableExistsError):
        table.create(rows((2023, "a", 2.0)))
    assert values(table.create(rows((2023, "a", 3.0)), replace=True), "amount") == [
        (3.0,)
    ]


def test_append_requires_matching_schema(table, rows):
    table.create(rows((2023, "a", 1.0)), ["year"])
    with pytest.raises(DataError, match="columns: amount"):
        table.append(rows().selectExpr("year", "kind", "int(amount) AS amount"))
    with pytest.raises(DataError, match="columns: kind"):
        table.append(rows().drop("kind"))
    assert values(
        table.append(rows((2022, "a", 2.0)).select("amount", "kind", "year"))
    ) == [(2022, "a", 2.0), (2023, "a", 1.0)]


def test_partition_overwrite_is_idempotent_and_preserves_other_files(
    table, rows, tmp_path
):
    table.create(
        rows((2022, "a", 1.0), (2023, "a", 2.0), (2023, "b", 3.0), (None, "b", 4.0)),
        ["year", "kind"],
    )
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "year=2023/kind=b" not in str(path)
    }
    for _ in range(2):
        replaced = table.replace_slice(
            rows((2023, "b", 30.0), (2022, "b", 99.0)), year=2023, kind="b"
        )
        assert values(replaced, "amount") == [(1.0,), (2.0,), (4.0,), (30.0,)]
    assert values(pq.read_table(tmp_path / "a table", columns=["amount"])) == values(
        replaced, "amount"
    )
    assert values(pq.read_table(tmp_path / "a table.replaced/change-1/old")) == [(3.0,)]
    assert other_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert values(table.replace_slice(rows(), year=2023), "amount") == [(1.0,), (4.0,)]
    with pytest.raises(DataError, match="is divided by"):
        table.replace_slice(rows(), amount=1.0)


def test_uncommitted_write_is_not_visible_to_readers(table, rows, tmp_path):
    table.write_files(rows((2023, "a", 1.0)))
    with pytest.raises(Exception, match="disk failed"):
        table.create(
            rows((2023, "a", 1.0))
            .repartition(2)
            .selectExpr("year", "string(raise_error('disk failed')) AS kind")
        )
    (tmp_path / "a table" / "_finished.json").write_text('{"schema": {"ty')
    assert not table.exists()
    with pytest.raises(DataError, match="does not exist"):
        table.read()
    assert values(table.create(rows((2023, "a", 2.0))), "amount") == [(2.0,)]


def fail_before_nth_rename(monkeypatch, n: int) -> None:
    """Patch ``Location.move_to`` to raise ``InterruptedError`` before the ``n``-th rename (zero-based)."""
    call_counter = count()
    original_move_to = Location.move_to

    def failing_move_to(source: Location, target: Location) -> None:
        if next(call_counter) == n:
            raise InterruptedError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", failing_move_to)


@pytest.mark.parametrize(
    "change, moves, changed",
    [
        (
            lambda table, new_df: table.replace_slice(new_df, year=2023, kind="a/b"),
            3,
            [1.0, 10.0],
        ),
        (
            lambda table, new_df: table.replace_slice(new_df, year=None),
            3,
            [1.0, 2.0, 20.0],
        ),
        (
            lambda table, new_df: table.append(new_df, label="late/returns"),
            3,
            [1.0, 2.0, 10.0, 20.0],
        ),
    ],
)
def test_write_is_atomic_when_interrupted_at_any_step(
    spark, rows, tmp_path, monkeypatch, change, moves, changed
):
    new_df = rows((2023, "a/b", 10.0), (None, "c", 20.0)).coalesce(1)
    for step in range(moves):
        location = Location(spark, str(tmp_path / f"stopped at {step}"))
        StoredTable(location).create(
            rows((2022, "a", 1.0), (2023, "a/b", 2.0)), ["year", "kind"]
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            fail_before_nth_rename(patch, step)
            change(StoredTable(location), new_df)
        assert [
            amount for (amount,) in values(StoredTable(location).read(), "amount")
        ] == (changed if step else [1, 2])
        assert [
            amount
            for (amount,) in values(change(StoredTable(location), new_df), "amount")
        ] == changed
        assert sorted(pq.read_table(location.path)["amount"].to_pylist()) == changed


def test_interrupted_backfill_resumes_but_different_run_is_rejected(
    spark, small_dir, tmp_path, monkeypatch
):
    settings = Settings(folder=str(tmp_path))
    original_replace_slice = StoredTable.replace_slice
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):

        def fail_between_renames(*args, **kwargs):
            fail_before_nth_rename(patch, 2)
            return original_replace_slice(*args, **kwargs)

        patch.setattr(StoredTable, "replace_slice", fail_between_renames)
        stage_table_backfill(spark, small_dir, settings)
    assert_same_rows(
        stage_table_backfill(spark, small_dir, settings),
        run_sql(STAGE_TABLE_BACKFILL, small_dir),
    )
    with pytest.raises(TableExistsError):
        stage_table_backfill(spark, small_dir, Settings(folder=str(tmp_path), run=3))
