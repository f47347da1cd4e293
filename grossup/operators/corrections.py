"""Apply analyst corrections: value patches, constructed rows, short-to-long form promotions and postcode fixes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from grossup import questionnaire as q
from grossup.functions.codes import ROW_POSTCODE
from grossup.functions.predicates import LONG, SHORT, UNIT_LEVEL, UNRETURNED
from grossup.functions.sql import first_true_name
from grossup.functions.text import to_snake_case, normalise_formtype, standard_postcode
from grossup.operators.frames import (
    aggregate,
    join_null_safe,
    join_sparse,
    union_all,
    with_columns,
)
from grossup.operators.lookups import add_local_area, add_regions
from grossup.operators.units import head_row_struct, get_head_rows, join_units
from grossup.questionnaire import ROW_KEY, UNIT_KEY
from grossup.sources.scratch import materialise
from grossup.sources.sizes import (
    broadcast_or_force_shuffle,
    repartition_if_small,
    materialize_subset,
)

CELLS = q.UNIT_COLUMNS + q.ANSWER_COLUMNS
POSTCODE_CELLS = ("q601", "referencepostcode")
INHERITED_CELLS = ("formtype", "cellnumber")

KIND = to_snake_case("construction_type")
NEW = "(kind <=> 'new')"
PROMOTION = "(kind <=> 'short_to_long')"
NO_POSTCODE = "(q601 IS NULL AND referencepostcode IS NULL)"

COPIES_PER_TASK = 10_000


def with_key_counts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``repeats``, the number of rows with the same key."""
    return join_null_safe(lines, aggregate(lines, keys, repeats="count(*)"), keys)


def flag_existing_keys(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``existing`` to ``lines``: true if the row key is present in ``rows``, otherwise null."""
    existing_keys = broadcast_or_force_shuffle(
        rows.selectExpr(*ROW_KEY, "true AS existing")
    )
    return join_null_safe(lines, existing_keys, ROW_KEY, "left")


def find_invalid_corrections(corrections: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the invalid lines of the construction and postcode files, each with its first validation error."""
    lines = with_columns(corrections, kind=KIND)
    head_rows = aggregate(responses, [UNIT_KEY], head=head_row_struct(INHERITED_CELLS))
    unit_promotions = lines.filter(
        f"edit_file = 'construction' AND {PROMOTION} AND {UNIT_LEVEL}"
    )
    units = head_rows.join(
        unit_promotions.selectExpr(UNIT_KEY, "true AS starts_at_zero").distinct(),
        UNIT_KEY,
        "full",
    )
    enriched = join_units(
        flag_existing_keys(with_key_counts(lines, ["edit_file", *ROW_KEY]), responses),
        units,
        extent=lines,
    )

    is_incomplete = " OR ".join(
        f"coalesce({column}, head.{column}) IS NULL" for column in INHERITED_CELLS
    )
    postcode_error = first_true_name(
        {"duplicate_key": "repeats > 1", "no_postcode": NO_POSTCODE}
    )
    construction_error = first_true_name(
        {
            "duplicate_key": "repeats > 1",
            "bad_type": f"kind IS NOT NULL AND NOT {NEW} AND NOT {PROMOTION}",
            "no_formtype": f"{PROMOTION} AND formtype IS NULL",
            "no_instance_zero": f"{PROMOTION} AND starts_at_zero IS NULL",
            "unknown_unit": f"NOT {NEW} AND head IS NULL",
            "key_exists": f"{NEW} AND existing",
            "incomplete_new": f"{NEW} AND ({is_incomplete})",
        }
    )
    reason = (
        f"if(edit_file = 'postcode', {postcode_error}, {construction_error}) AS reason"
    )
    return enriched.selectExpr("line_no", "edit_file", *ROW_KEY, reason).filter(
        "reason IS NOT NULL"
    )


def overwrite_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` with the non-null fields of the ``patch`` struct. A patch cannot set a value to null."""
    return with_columns(
        rows, {name: f"coalesce(patch.{name}, {name})" for name in columns}
    )


def patch_cells(
    rows: DataFrame, patches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` from ``patches`` by row key, keeping any matched patch in a ``patch`` struct column."""
    patch_structs = patches.selectExpr(*ROW_KEY, "struct(*) AS patch")
    return overwrite_cells(join_sparse(rows, patch_structs, ROW_KEY), columns)


def construct(
    responses: DataFrame, constructions: DataFrame, faults: DataFrame
) -> DataFrame:
    """Apply the construction file, skipping all corrections for units that appear in ``faults``.

    Updated and inserted rows are flagged ``is_constructed``, which excludes them from imputation unless their
    patch sets ``force_imputation``.
    """
    valid = join_units(
        constructions, faults.select(UNIT_KEY).distinct(), "anti"
    ).withColumn("kind", expr(KIND))
    cleaned = with_columns(
        valid,
        formtype=normalise_formtype("formtype"),
        q604=f"if({PROMOTION}, 'Yes', q604)",
    )
    patches = materialise(
        cleaned.selectExpr(*q.RESPONSE_COLUMNS, "kind", "force_imputation"), "patches"
    )
    responses = responses.selectExpr(*q.RESPONSE_COLUMNS)

    patched = patch_cells(
        _prepare_patch_targets(responses, patches), patches.filter(f"NOT {NEW}"), CELLS
    ).selectExpr(
        *q.RESPONSE_COLUMNS,
        "patch IS NOT NULL AS is_constructed",
        "patch.force_imputation",
    )
    return with_columns(
        union_all(patched, _build_new_rows(responses, patches.filter(NEW))),
        {
            column: f"if(is_constructed, {standard_postcode(column)}, {column})"
            for column in POSTCODE_CELLS
        },
        instance=f"if({SHORT} AND {UNRETURNED}, NULL, instance)",
        force_imputation="force_imputation <=> true",
    )


def _prepare_patch_targets(responses: DataFrame, patches: DataFrame) -> DataFrame:
    """Create a target row for each patch: fill ``instance`` on unreturned forms and copy promoted forms per patch."""
    promotions = materialize_subset(
        aggregate(patches.filter(PROMOTION), [UNIT_KEY], lines="count(*)"), "promotions"
    )
    default_instance = f"CASE WHEN {UNRETURNED} AND {LONG} THEN 1 WHEN {UNRETURNED} AND {SHORT} THEN 0 END"
    unpromoted = repartition_if_small(join_units(responses, promotions, "anti"))
    unpromoted_targets = with_columns(
        unpromoted, instance=f"coalesce(instance, {default_instance})"
    )
    promoted_targets = (
        get_head_rows(join_units(responses, promotions, "inner"), [*CELLS, "lines"])
        .withColumn(
            "start", expr(f"explode(sequence(0L, lines - 1, {COPIES_PER_TASK}L))")
        )
        .repartition(UNIT_KEY, "start")
        .withColumn(
            "instance",
            expr(
                f"explode(sequence(start, least(start + {COPIES_PER_TASK}, lines) - 1))"
            ),
        )
    )
    return union_all(unpromoted_targets, promoted_targets.drop("lines", "start"))


def _build_new_rows(responses: DataFrame, patches: DataFrame) -> DataFrame:
    head_rows = aggregate(responses, [UNIT_KEY], head=head_row_struct(INHERITED_CELLS))
    inherited = {
        column: f"coalesce({column}, head.{column})" for column in INHERITED_CELLS
    }
    return with_columns(
        join_units(patches, head_rows), inherited, is_constructed="true"
    ).drop("head", "kind")


def validate_postcode_patches(patches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the postcode patches with a rejection ``reason`` on those that cannot be applied to ``rows``."""
    lines = with_key_counts(
        patches.select("line_no", *ROW_KEY, *POSTCODE_CELLS), ROW_KEY
    )
    reason = first_true_name(
        {
            "duplicate_key": "repeats > 1",
            "no_postcode": NO_POSTCODE,
            "unmatched": "existing IS NULL",
        }
    )
    return with_columns(flag_existing_keys(lines, rows), reason=reason).drop(
        "repeats", "existing"
    )


def patch_postcodes(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Apply the valid postcode patches, adding ``is_constructed`` and the patch's postcode as ``patched_postcode``."""
    valid = judged.filter("reason IS NULL").selectExpr(
        *ROW_KEY, *POSTCODE_CELLS, f"{ROW_POSTCODE} AS postcode"
    )
    patched = patch_cells(rows, valid, POSTCODE_CELLS)
    return with_columns(
        patched, is_constructed="patch IS NOT NULL", patched_postcode="patch.postcode"
    ).drop("patch")


def update_imputed_sites(patched: DataFrame) -> DataFrame:
    """Update the site postcodes of imputed rows after ``patch_postcodes`` so that they can be grouped by site.

    Their site postcodes are already standardised, so patched values must be too. A patch changes the row's site
    even if it only provides the unit's postcode.
    """
    site_postcode = "if(is_constructed AND q601 IS NOT NULL, patched_postcode, q601)"
    return with_columns(patched, q601=site_postcode).drop("is_constructed")


def refresh_geography(
    patched: DataFrame, postcode_directory: DataFrame, code_lookups: DataFrame
) -> DataFrame:
    """Recompute geography after ``patch_postcodes``. Patched postcodes are kept even if not in the directory."""
    geocoded = add_local_area(
        patched,
        postcode_directory,
        f"if(is_constructed, patched_postcode, {ROW_POSTCODE})",
    )
    harmonised = geocoded.withColumn(
        "postcodes_harmonised", coalesce("patched_postcode", "postcode")
    )
    return add_regions(harmonised.drop("patched_postcode", "postcode"), code_lookups)
