"""Compare jobs with their reference SQL in DuckDB, using inputs with injected nulls."""

import duckdb
import pyarrow as pa
import pytest

from grossup.llm import jobs, jobs_sql
from tests.support import assert_same_rows

NULL_INJECTION_EXPRS = {
    "documents": "if(doc_id % 41 = 0, NULL, text) AS text, if(doc_id % 7 = 0, NULL, source) AS source",
    "pages": "if(page_id % 41 = 0, NULL, url) AS url",
}


@pytest.mark.parametrize(
    "job, name", [(jobs.quality_verdicts, "documents"), (jobs.url_verdicts, "pages")]
)
def test_job_matches_reference_sql(spark, medium_dir, tmp_path, job, name):
    sql = getattr(jobs_sql, job.__name__.upper())
    with duckdb.connect() as connection:
        inject_nulls_sql = f"SELECT * REPLACE ({NULL_INJECTION_EXPRS[name]}) FROM '{medium_dir}/{name}.parquet'"
        connection.execute(f"CREATE TABLE {name} AS {inject_nulls_sql}")
        connection.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet'")
        assert_same_rows(job(spark, str(tmp_path)), pa.table(connection.sql(sql)))
