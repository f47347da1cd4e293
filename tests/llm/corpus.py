"""Helpers for building small test corpora. All text and personal data in these tests is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 東京、大阪。 😀😀 a\N{NO-BREAK SPACE}b \x00\x1c",
    "it's we'll <|endoftext|>x</w> 12.5% \n\n  #tag | $5 <b> & *",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with ``doc_id`` starting at 0."""
    return table(
        spark,
        "doc_id long, text string, source string",
        [(*row, "site") for row in enumerate(texts)],
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def random_text(num_words: int, seed: int) -> str:
    """Generate random words that are unlikely to collide with those from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )
