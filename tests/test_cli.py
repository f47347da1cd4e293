"""Test the command-line interface."""

from grossup.cli import build_parser, jobs, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(f"  {name} " in help_text for name in jobs())


def test_job_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert main(["response_rate", small_dir, "--result", str(tmp_path / "rate")]) == 0
    assert 0 < spark.read.parquet(str(tmp_path / "rate")).first().response_rate <= 1


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["response_rate", str(tmp_path)]) == 1
    assert "table contributors is missing" in caplog.text


def test_job_fails_on_unsupported_or_missing_options(tmp_path, caplog):
    assert main(["response_rate", str(tmp_path), "--layout", "theirs.csv"]) == 1
    assert main(["historic_backdata", str(tmp_path)]) == 1
    assert "'layout'" in caplog.text and "'rename_map'" in caplog.text
