from pyspark.sql.functions import length

from grossup.llm.documents import attach, select_keyed_texts


def test_attach_does_not_shuffle_unused_text_column(spark, small_dir, at_scale, capsys):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    lengths_df = select_keyed_texts(docs_df).select(
        "row_key", length("text").alias("chars")
    )
    result_df = attach(
        docs_df, lengths_df, lambda annotations: {"chars": annotations["chars"]}
    )
    result_df.select("doc_id", "chars").explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert len(shuffles) == 2 and not any("text#" in node for node in shuffles)
    assert result_df.filter("NOT chars <=> length(text)").isEmpty()
