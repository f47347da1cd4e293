"""Enrich rows from lookup tables. Lookups never drop or duplicate rows, and unmatched keys yield null.

A lookup is broadcast only if its files are small, which always holds for the code lists and cell populations.
The owner and postcode tables grow with the survey; once large, they use a shuffle join on salted keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from grossup.functions.codes import AREA, ROW_POSTCODE
from grossup.functions.sql import first_true_name, is_in, literal
from grossup.functions.text import is_blank, read_number, whole
from grossup.operators.frames import (
    aggregate,
    join_skewed,
    pack_columns,
    unpack_columns,
    with_columns,
)
from grossup.operators.units import join_units
from grossup.questionnaire import REFERENCE_LIST_CELL, ROW_KEY, UNIT_KEY
from grossup.sources.sizes import broadcast_if_small, repartition_if_small

REGION_LEVELS = ("itl2", "itl1")
CODE_MAPPERS = ("sic_pg_num", "pg_num_alpha", "sic_pg_alpha", *REGION_LEVELS)
HOME_COUNTRY = "GB"


def build_code_table(code_lookups: DataFrame, **mappers: str) -> DataFrame:
    """Pivot to one row per ``from_code`` and one column per mapper, taking the minimum ``to_code`` on conflicts."""
    agg_exprs = {
        column: f"min(if(mapper = {literal(mapper)}, to_code, NULL))"
        for column, mapper in mappers.items()
    }
    mappings_df = code_lookups.filter(is_in("mapper", mappers.values())).filter(
        "from_code IS NOT NULL"
    )
    return aggregate(mappings_df, ["from_code"], agg_exprs)


def join_code_table(rows: DataFrame, key_expr: str, code_table: DataFrame) -> DataFrame:
    """Left join a table from ``build_code_table``, using ``key_expr`` as the join key."""
    return rows.join(
        broadcast_if_small(code_table),
        F.expr(f"string({key_expr}) = from_code"),
        "left",
    ).drop("from_code")


def add_product_group(rows: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Add ``pg_numeric`` (the reported product, or else the industry default) and its letter code ``pg_alpha``."""
    defaults_df = with_columns(
        build_code_table(code_lookups, usual="sic_pg_num"),
        usual=whole(read_number("usual")),
    )
    pg_numeric_df = (
        join_code_table(rows, "rusic", defaults_df)
        .withColumn("pg_numeric", coalesce("q201", "usual"))
        .drop("usual")
    )
    return join_code_table(
        pg_numeric_df,
        "pg_numeric",
        build_code_table(code_lookups, pg_alpha="pg_num_alpha"),
    )


def owner_or_default(owner: str) -> str:
    return f"if({is_blank(owner)}, {literal(HOME_COUNTRY)}, {owner})"


def add_owner(rows: DataFrame, unit_owners: DataFrame) -> DataFrame:
    """Set ``ultfoc`` to the owner's country, defaulting to ``HOME_COUNTRY`` if it is missing or blank."""
    owners_df = unit_owners.selectExpr(f"ruref AS {UNIT_KEY}", "ultfoc")
    joined_df = join_units(rows.drop("ultfoc"), owners_df)
    return with_columns(joined_df, ultfoc=owner_or_default("ultfoc"))


def add_population(
    rows: DataFrame, cell_universe: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the cell's population totals, ``uni_count`` and ``uni_employment``."""
    cells_df = cell_universe.selectExpr(
        "cell_no AS cellnumber", "uni_count", "uni_employment"
    )
    return rows.join(broadcast_if_small(cells_df), "cellnumber", how)


def add_local_area(
    rows: DataFrame, postcode_directory: DataFrame, postcode_expr: str = ROW_POSTCODE
) -> DataFrame:
    """Set ``postcode`` and its local area ``itl``. Both are null if the postcode is not in the directory."""
    areas_df = postcode_directory.selectExpr(
        "pcd2 AS sought", "pcd2 AS postcode", "itl"
    )
    keyed_df = with_columns(rows, sought=postcode_expr).drop("postcode")
    return join_skewed(keyed_df, areas_df, ["sought"], ROW_KEY, "left").drop("sought")


def add_regions(
    rows: DataFrame, code_lookups: DataFrame, named: bool = False
) -> DataFrame:
    """Add the local area's ``itl2`` (finer) and ``itl1`` (coarser) regions, plus their ``_name`` columns if ``named``."""
    regions_df = build_code_table(
        code_lookups, **{level: level for level in REGION_LEVELS}
    )
    for level in REGION_LEVELS if named else ():
        names_df = get_region_names(code_lookups).filter(col("region_level") == level)
        regions_df = regions_df.join(
            names_df.selectExpr(
                f"region_code AS {level}", f"region_name AS {level}_name"
            ),
            level,
            "left",
        )
    return join_code_table(rows, "itl", regions_df)


def get_region_names(code_lookups: DataFrame) -> DataFrame:
    """Return the ``region_name`` for each ``region_level`` and ``region_code``."""
    regions_df = code_lookups.filter(is_in("mapper", REGION_LEVELS))
    regions_df = regions_df.selectExpr(
        "mapper AS region_level", "to_code AS region_code", "label"
    )
    return aggregate(
        regions_df, ["region_level", "region_code"], region_name="min(label)"
    )


def enrich_with_lookups(
    rows: DataFrame,
    code_lookups: DataFrame,
    postcode_directory: DataFrame,
    unit_owners: DataFrame | None = None,
    cell_universe: DataFrame | None = None,
) -> DataFrame:
    """Add product group and geography columns, plus owner and cell population if those lookups are provided."""
    keyed_df = with_columns(rows.drop("ultfoc"), postcode=ROW_POSTCODE, area=AREA)
    packed_df = repartition_if_small(
        pack_columns(keyed_df, [*ROW_KEY, "q201", "rusic", "cellnumber", "postcode"])
    )
    enriched_df = add_product_group(packed_df, code_lookups)
    if unit_owners is not None:
        enriched_df = add_owner(enriched_df, unit_owners)
    if cell_universe is not None:
        enriched_df = add_population(enriched_df, cell_universe)
    return unpack_columns(
        add_regions(
            add_local_area(enriched_df, postcode_directory, "postcode"),
            code_lookups,
            named=True,
        )
    )


def unmatched_keys(
    enriched_df: DataFrame, unit_owners: DataFrame, code_lookups: DataFrame
) -> DataFrame:
    """Return the non-null keys that had no match in a lookup, with counts of the affected rows and units."""
    unmatched_key_exprs = {
        "cell": "if(uni_count IS NULL, cellnumber, NULL)",
        "industry": "if(q201 IS NULL AND usual IS NULL, rusic, NULL)",
        "product": "if(pg_alpha IS NULL, q201, NULL)",
        "region": "if(itl2 IS NULL OR itl1 IS NULL, itl, NULL)",
    }
    joined_df = join_code_table(
        enriched_df, "rusic", build_code_table(code_lookups, usual="sic_pg_num")
    )
    keys_df = joined_df.selectExpr(
        UNIT_KEY,
        *(f"string({expr}) AS {name}" for name, expr in unmatched_key_exprs.items()),
    )
    known_owners_df = unit_owners.filter(f"NOT {is_blank('ultfoc')}").select("ruref")
    per_unit_df = (
        aggregate(keys_df, keys_df.columns, row_count="count(*)")
        .join(known_owners_df, col(UNIT_KEY) == col("ruref"), "left")
        .withColumn("owner", F.expr(f"if(ruref IS NULL, string({UNIT_KEY}), NULL)"))
        .unpivot(
            [UNIT_KEY, "row_count"],
            [*unmatched_key_exprs, "owner"],
            "lookup_name",
            "key_value",
        )
        .filter("key_value IS NOT NULL")
    )
    count_exprs = {
        "row_count": "sum(row_count)",
        "unit_count": f"count(DISTINCT {UNIT_KEY})",
    }
    return aggregate(per_unit_df, ["lookup_name", "key_value"], count_exprs)


def find_conflicting_codes(code_lookups: DataFrame) -> DataFrame:
    """Return codes that a manually maintained lookup maps to no value or to multiple values."""
    mappings_df = code_lookups.filter(is_in("mapper", CODE_MAPPERS)).filter(
        "from_code IS NOT NULL"
    )
    agg_exprs = {
        "target_count": "bigint(size(collect_set(to_code)))",
        "targets": "sort_array(collect_set(to_code))",
    }
    return aggregate(mappings_df, ["mapper", "from_code"], agg_exprs).filter(
        "target_count <> 1"
    )


def find_inconsistent_industries(
    code_lookups: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return industries whose product letter is missing or differs between the direct and ``pg_numeric`` lookups."""
    industries_df = build_code_table(
        code_lookups, pg_numeric="sic_pg_num", direct="sic_pg_alpha"
    )
    letters_df = build_code_table(code_lookups, via_number="pg_num_alpha")
    problem_expr = first_true_name(
        {
            "gap": "via_number IS NULL OR direct IS NULL",
            "mismatch": "via_number <> direct",
        }
    )
    checked_df = join_code_table(
        industries_df.withColumnRenamed("from_code", "sic"), "pg_numeric", letters_df
    ).selectExpr(
        "sic", "pg_numeric", "via_number", "direct", f"{problem_expr} AS problem"
    )
    unit_counts_df = aggregate(
        responses, ["rusic"], units=f"count(DISTINCT {UNIT_KEY})"
    ).selectExpr("string(rusic) AS sic", "units")
    inconsistent_df = checked_df.filter("problem IS NOT NULL").join(
        unit_counts_df, "sic", "left"
    )
    return inconsistent_df.selectExpr(
        *checked_df.columns, "coalesce(units, 0) AS unit_count"
    )


def find_units_to_move(reference_list: DataFrame) -> DataFrame:
    """Return long-form units on the reference list that are not already in the reference-list cell."""
    return (
        reference_list.filter(f"formtype = '1' AND cellnumber <> {REFERENCE_LIST_CELL}")
        .select(UNIT_KEY)
        .distinct()
    )


def move_to_reference_list(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Reassign ``units`` to the reference-list cell (largest firms, imputed separately) and flag their rows as ``moved``."""
    return with_columns(
        join_units(rows, units.withColumn("moved", lit(True))),
        cellnumber=f"if(moved, {REFERENCE_LIST_CELL}, cellnumber)",
        selectiontype="if(moved, 'L', selectiontype)",
        moved="moved IS NOT NULL",
    )
