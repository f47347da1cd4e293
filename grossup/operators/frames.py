"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr

from grossup.functions.sql import Scalar, all_of, literal, quoted
from grossup.sources.scratch import materialise
from grossup.sources.sizes import is_small, materialize_subset

NUM_SALT_BUCKETS = 1024


def with_columns(
    rows: DataFrame, columns: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add or replace columns in a single projection. Every expression is evaluated against the input columns."""
    return rows.withColumns(
        {name: expr(sql) for name, sql in {**(columns or {}), **named_exprs}.items()}
    )


def project(rows: DataFrame, layout: Sequence[str], /, **derived: str) -> DataFrame:
    """Select the ``layout`` columns in order, computing those in ``derived`` from their SQL expressions."""
    expressions = {name: f"{sql} AS {quoted(name)}" for name, sql in derived.items()}
    return rows.selectExpr(*(expressions.get(name, quoted(name)) for name in layout))


def apply_layout(
    rows: DataFrame, layout: Sequence[str], /, **derived: str
) -> DataFrame:
    """Select columns like ``project``, filling any ``layout`` columns missing from the input with nulls."""
    missing = [name for name in layout if name not in rows.columns]
    return project(
        rows, layout, **{**dict.fromkeys(missing, "string(NULL)"), **derived}
    )


def held(rows: DataFrame, columns: Iterable[str]) -> tuple[str, ...]:
    """Return the subset of ``columns`` present in ``rows``."""
    present = set(rows.columns)
    return tuple(name for name in columns if name in present)


def pack_columns(rows: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Pack all columns except ``exclude`` into a struct so that subsequent joins copy them as a single field."""
    packed_fields = ", ".join(
        quoted(name) for name in rows.columns if name not in exclude
    )
    return rows.selectExpr(f"struct({packed_fields}) AS packed", *exclude)


def unpack_columns(rows: DataFrame) -> DataFrame:
    """Flatten the struct created by ``pack_columns`` back into top-level columns."""
    return rows.selectExpr("packed.*", "* EXCEPT (packed)")


def aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str] | None = None,
    /,
    **named_exprs: str,
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    agg_exprs = {**(measures or {}), **named_exprs}
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Missing columns are filled with null, or with false if they are boolean."""
    boolean_columns = {
        name for df in dfs for name, data_type in df.dtypes if data_type == "boolean"
    }

    def add_missing_booleans(df: DataFrame) -> DataFrame:
        missing = sorted(boolean_columns.difference(df.columns))
        return with_columns(df, dict.fromkeys(missing, "false")) if missing else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(add_missing_booleans, dfs),
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = ("line_no",),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("position", row_number).filter("position = 1").drop("position")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, returning each join key column once."""
    right_keys = {key: f"other_{key}" for key in keys}
    condition = all_of(
        *(
            f"{quoted(key)} <=> {quoted(right_key)}"
            for key, right_key in right_keys.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe left join for when few ``rows`` match. Shuffles only matching rows if the lookup key set is small."""
    if is_small(rows) or not is_small(
        lookup_keys := materialize_subset(lookup.select(*keys).distinct(), "keys")
    ):
        return join_null_safe(rows, lookup, keys, "left")
    matched, unmatched = (
        join_null_safe(rows, broadcast(lookup_keys), keys, how)
        for how in ("semi", "anti")
    )
    return join_null_safe(matched, lookup.hint("merge"), keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def pair_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two versions into ``old`` and ``new`` structs of ``columns``, null where the key is missing."""
    struct_expr = f"struct({', '.join(map(quoted, columns))})"
    before = old.selectExpr(*keys, f"{struct_expr} AS old")
    after = new.selectExpr(*keys, f"{struct_expr} AS new")
    return join_null_safe(before, after, keys, "full")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``rows``, which may be heavily skewed on a join key, including the null key.

    A small lookup is broadcast. Otherwise a pass over the key columns finds the hot keys. Their rows are salted with
    a hash of ``salt_columns``, and the matching lookup rows are replicated for every salt. If there are too many hot
    keys to broadcast, all rows are salted, and another pass finds the salts that each key must be replicated for.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salt = f"pmod(xxhash64({', '.join(map(quoted, salt_columns))}), {NUM_SALT_BUCKETS})"
    hot_keys = materialise(
        aggregate(rows, keys, is_crowded=f"count(*) > {NUM_SALT_BUCKETS}").filter(
            "is_crowded"
        ),
        "crowded_keys",
    )
    if is_small(hot_keys):
        rows, lookup = (
            join_null_safe(side, broadcast(hot_keys), keys, "left")
            for side in (rows, lookup)
        )
        salted = with_columns(rows, salt=f"if(is_crowded, {salt}, 0L)").drop(
            "is_crowded"
        )
        all_salts = (
            f"explode(sequence(0L, if(is_crowded, {NUM_SALT_BUCKETS - 1}L, 0L)))"
        )
        replicated = (
            with_columns(lookup, salt=all_salts).drop("is_crowded").hint("merge")
        )
    else:
        salted = with_columns(rows, salt=salt)
        replicated = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame from literals inlined in the query plan, which avoids starting a Python worker."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})")
