"""Generate a copy of the input tables with realistic data quality issues. All corrupted values are synthetic."""

from pathlib import Path

import duckdb

from grossup.sources.schemas import TABLE_SCHEMAS

# Key columns hashed for each table, so that duplicates of a row are corrupted identically.
ROW_KEYS_BY_TABLE = {
    "contributors": "reference",
    "responses": "reference, instance, questioncode, response, createddate",
    "frozen_responses": "reference, instance",
    "backdata": "reference, instance",
    "ni_responses": "ru_ref, q211",
    "analyst_edits": "line_no",
    "analyst_flags": "line_no",
    "site_factors": "reference, instance, site_id",
    "unit_owners": "ruref",
    "postcode_directory": "pcd2",
    "cell_universe": "cell_no",
    "code_lookups": "mapper, from_code, to_code",
}
NON_NULL_COLUMNS = {
    *"reference period survey createdby createddate questioncode last_frozen imp_class imp_marker period_year".split(),
    *"ru_ref edit_file flag_file line_no ruref pcd2 cell_no uni_count uni_employment mapper".split(),
}
NON_NULL_CONTRIBUTOR_COLUMNS = {
    "formtype",
    "legalstatus",
    "selectiontype",
    "status",
    "statusencoded",
}
TABLES_WITH_DUPLICATES = {
    "contributors",
    "responses",
    "backdata",
    "ni_responses",
    "site_factors",
    "code_lookups",
}
TABLES_KEYED_BY_INSTANCE = {"frozen_responses", "backdata"}

DIRTY_POSTCODE_EXPRS = ["''", "'ab1'", "'far too long'", "lower({c})", "chr(9) || {c}"]
DIRTY_VALUE_EXPRS = {
    "response": [
        "''",
        "' 7 '",
        "'-1e3'",
        "'1e999'",
        "'12d'",
        "'.5'",
        "'2.5'",
        "chr(9) || '4'",
        "'4' || chr(10)",
        "'No'",
    ],
    "q200": ["'X'", "'nan'", "''", "'D'"],
    "q201": ["'999'"],
    "q202": ["0", "-{c}"],
    "q211": ["0", "-{c}"],
    "q305": ["-{c}"],
    "q601": DIRTY_POSTCODE_EXPRS,
    "q602": ["0", "-10"],
    "q604": ["'No'", "'no'"],
    "q706": ["0", "-{c}"],
    "referencepostcode": DIRTY_POSTCODE_EXPRS,
    "status": ["'Clear'", "'Check needed'", "'Form sent out'"],
    "selectiontype": ["'P'", "'C'"],
    "legalstatus": ["'7'"],
    "cellnumber": ["817", "0"],
    "employment": ["0", "-1"],
    "region": ["'YY'"],
    "birthdate": ["'1/2/2003'", "' 01/02/2003'", "'29/02/2004'"],
    "ultfoc": ["'  '"],
    "ult_foc": ["''"],
    "accept_changes": ["true", "false"],
    "manual_outlier": ["'t'"],
}


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Copy the input tables with injected errors and return the target directory.

    Nulls or corrupts a few percent of the values, renumbers some instance 0 rows, and drops or duplicates some rows.
    """
    with duckdb.connect() as connection:
        for table, schema in TABLE_SCHEMAS.items():

            def hash_bucket_expr(salt: str, table: str = table) -> str:
                return f"hash({ROW_KEYS_BY_TABLE[table]}, '{salt}{seed}') // 1000 % 100"

            select_exprs = []
            for column in schema:
                is_non_null = column in NON_NULL_COLUMNS or (
                    table == "contributors" and column in NON_NULL_CONTRIBUTOR_COLUMNS
                )
                dirty_exprs = [
                    *([] if is_non_null else ["NULL"]),
                    *DIRTY_VALUE_EXPRS.get(column, []),
                ]
                if column == "instance" and table in TABLES_KEYED_BY_INSTANCE:
                    dirty_exprs = ["nullif({c}, 0)", "if({c} = 0, -1, {c})"]
                when_clauses = " ".join(
                    f"WHEN {index} THEN {expr.format(c=column)}"
                    for index, expr in enumerate(dirty_exprs)
                )
                select_exprs.append(
                    f"CASE {hash_bucket_expr(column)} {when_clauses} ELSE {column} END AS {column}"
                    if dirty_exprs
                    else column
                )

            query = f"SELECT {', '.join(select_exprs)} FROM '{source_dir}/{table}.parquet' WHERE {hash_bucket_expr('dropped')} > 0"
            if table in TABLES_WITH_DUPLICATES:
                query += f" UNION ALL {query} AND {hash_bucket_expr('repeated')} < 5"
            connection.execute(f"COPY ({query}) TO '{target_dir}/{table}.parquet'")
    return str(target_dir)
