"""Tests for Spark session configuration and thread-safe caching of shared steps."""

import pyarrow.parquet as pq
import pytest

from grossup.plans.run import Run, once
from grossup.session import together, apply_session_defaults, tuned_for_streaming

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_existing_session_config_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(HUGE_METHOD_LIMIT_KEY, "12345")
    apply_session_defaults(session)
    with tuned_for_streaming(session, state_partitions=40):
        assert session.conf.get("spark.sql.shuffle.partitions") == "40"
        assert "RocksDB" in session.conf.get(STATE_STORE_PROVIDER_KEY)
    assert "RocksDB" not in session.conf.get(STATE_STORE_PROVIDER_KEY)
    assert (
        session.conf.get(HUGE_METHOD_LIMIT_KEY),
        session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("12345", "8")


def test_locked_cached_property_evaluates_once_on_success_or_failure(spark):
    calls = []

    class Steps:
        @once
        def counted(self):
            calls.append("counted")
            return spark.range(5).count()

        @once
        def broken(self):
            calls.append("broken")
            raise KeyError(self.counted)

    steps = Steps()
    assert together(spark, *[lambda: steps.counted] * 4) == [5] * 4
    with pytest.raises(KeyError):
        together(spark, *[lambda: steps.broken] * 4)
    assert calls == ["counted", "broken"]


@pytest.mark.parametrize("chosen, codec", [(None, "zstd"), ("snappy", "snappy")])
def test_stage_tables_use_zstd_unless_session_overrides_codec(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    stored_df = Run(session, str(tmp_path)).workspace.resume(
        "numbers", lambda: session.range(3)
    )
    assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {codec}


def test_large_input_is_split_into_bounded_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    # Create a dummy file; only its size affects partitioning.
    with (tmp_path / "large.txt").open("wb") as file:
        file.truncate(64 << 20)
    Run(session, str(tmp_path))
    assert session.read.text(str(tmp_path / "large.txt")).rdd.getNumPartitions() == 4


def test_parquet_dictionary_size_is_bounded_for_high_cardinality_columns(
    spark, tmp_path
):
    session = spark.newSession()
    amounts_df = session.range(300_000, numPartitions=1).selectExpr(
        "if(id % 4 = 0, rand(1), 0D) AS amount"
    )
    (file,) = (
        Run(session, str(tmp_path))
        .workspace.resume("amounts", lambda: amounts_df)
        .inputFiles()
    )
    column_chunk = pq.read_metadata(file).row_group(0).column(0)
    assert column_chunk.data_page_offset < 100_000
