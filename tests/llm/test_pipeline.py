import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from grossup.sources.scratch import materialise
from tests.llm.corpus import documents, collect_sorted, random_text, table

CONTAMINATED_TEXT = random_text(30, 100)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    table(spark, "item_id long, text string", [(0, CONTAMINATED_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_previous_stage_output(spark, data_dir):
    long_line = random_text(5000, 9)
    texts = [f"{random_text(40, i)}\nall rights reserved" for i in range(4)]
    texts += [
        "too short",
        random_text(40, 0),
        f"{random_text(40, 1)}.\n{random_text(30, 6)}",
        long_line,
        f"{long_line} and more",
    ]
    texts += [f"{random_text(30, 7)} {CONTAMINATED_TEXT}"]
    docs_df = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    expected_dtypes = docs_df.dtypes
    kept_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        kept_ids_by_stage.append({row.doc_id for row in docs_df.collect()})

    assert [set(range(10)) - kept_ids for kept_ids in kept_ids_by_stage] == [
        {4},
        {4, 5},
        {4, 5, 8},
        {4, 5, 8, 9},
    ]
    expected_texts = [
        *(random_text(40, i) for i in range(4)),
        random_text(30, 6),
        long_line,
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted(docs_df)] == [
        (text, len(text)) for text in expected_texts
    ]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [None, 1, 1, 4]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("simhash_near_dedup", [None, 1, 2, 4]),
        ("benchmark_decontamination", [1, 1, 2, 3, 4]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, data_dir, name, expected
):
    rows = [(1, random_text(30, 1), "a")] * 2
    rows += [
        (None, CONTAMINATED_TEXT, None),
        (2, None, "a"),
        (3, "", "a"),
        (4, random_text(50_000, 4), ""),
    ]
    conflicting_columns = [
        "kept",
        "original",
        "deduped_text",
        "fingerprint",
        "contaminated",
    ]
    docs_df = table(spark, "doc_id long, text string, source string", rows).withColumns(
        dict.fromkeys(conflicting_columns, lit(7))
    )
    result = (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in result] == expected
    assert name == "bpe_encoding" or {
        row[column] for row in result for column in conflicting_columns
    } == {7}


def test_line_dedup_keeps_one_of_multiline_near_duplicates(spark, data_dir):
    lines = [random_text(25, i) for i in range(8)]
    doc_lines = [
        lines,
        [f"{lines[0]} changed", *lines[1:]],
        [lines[1], random_text(19, 8)],
        [lines[2], random_text(20, 9)],
    ]
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, map("\n".join, doc_lines)), data_dir
    )
    assert [(row.doc_id, row.text) for row in collect_sorted(deduped_df)] == [
        (0, "\n".join(lines)),
        (3, random_text(20, 9)),
    ]


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_the_match(
    spark, data_dir
):
    words = CONTAMINATED_TEXT.split()
    question = " ".join(words[:14])
    answer = " ".join(words[14:])
    texts = [
        *(f"{random_text(30, i)} {question}\n{answer}" for i in range(2)),
        random_text(30, 2),
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [2]


@pytest.mark.parametrize(
    "texts, survivors",
    [
        ([], []),
        (["short", random_text(30, 1), random_text(30, 1), CONTAMINATED_TEXT], [1]),
    ],
)
def test_pipeline_end_to_end(spark, data_dir, texts, survivors):
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert [row.doc_id for row in rows] == survivors
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
