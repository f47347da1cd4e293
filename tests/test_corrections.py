"""Test analyst correction files and lookup joins."""

import pytest

from grossup import DataError, Settings
from grossup.operators import corrections
from grossup.plans.corrections import (
    apply_constructions,
    postcode_corrections,
    reference_list_override,
)
from grossup.plans.mapping import map_responses
from tests.forms import (
    CODE_LOOKUPS,
    LOOKUPS,
    POSTCODES,
    numbered,
    row,
    short_form,
    unreturned_form,
)
from tests.support import (
    get_export_path,
    make_df,
    read_export,
    read_report,
    values,
    write_inputs,
)


def patch(reference, instance, construction_type=None, **overrides):
    return {
        "edit_file": "construction",
        "reference": reference,
        "instance": instance,
        "construction_type": construction_type,
        **overrides,
    }


def test_invalid_corrections_get_first_matching_rejection_reason(spark):
    cases = [
        (patch(1, None, "junk"), "duplicate_key"),
        (patch(1, None), "duplicate_key"),
        (patch(1, 0, edit_file="postcode"), "no_postcode"),
        (patch(1, 1, "replace"), "bad_type"),
        (patch(1, 2, "Short to long"), "no_formtype"),
        (patch(1, 3, "short_to_long", formtype="1"), "no_instance_zero"),
        (patch(9, 0), "unknown_unit"),
        (patch(1, 0, " NEW "), "key_exists"),
        (patch(9, 1, "new", formtype="1"), "incomplete_new"),
        (patch(1, 4, "new"), None),
    ]
    edits_df = make_df(spark, "analyst_edits", numbered(*(edit for edit, _ in cases)))
    invalid_df = corrections.find_invalid_corrections(
        edits_df, make_df(spark, "frozen_responses", [row(1, 0)])
    )
    assert values(invalid_df, "line_no", "reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases, 1) if reason
    ]


def test_constructions_update_rows_convert_short_forms_and_insert_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "COPIES_PER_TASK", 2)
    frozen_rows = [
        unreturned_form(1),
        short_form(2, q701=5.0),
        row(3, 0, cellnumber=8),
        unreturned_form(4, formtype="0006"),
        row(5, 0),
    ]
    edits = numbered(
        patch(1, 1, q211=10.0, q601="ab1 2cd", force_imputation=True),
        *(patch(2, instance, "short_to_long", formtype="1.0") for instance in range(3)),
        patch(3, 1, "new", q211=7.0, q204=7.0),
        patch(5, 0, q211=1.0),
        patch(5, 1, "junk"),
    )
    data_dir = write_inputs(
        tmp_path / "in", frozen_responses=frozen_rows, analyst_edits=edits
    )
    constructed_df = apply_constructions(
        spark, data_dir, Settings(folder=str(tmp_path))
    )
    assert values(
        constructed_df,
        "reference",
        "instance",
        "formtype",
        "cellnumber",
        "q211",
        "q601",
        "q604",
        "is_constructed",
    ) == [
        (1, 1, "0001", 1, 10.0, "AB1  2CD", None, True),
        *((2, instance, "0001", 1, None, None, "Yes", True) for instance in range(3)),
        (3, 0, "0001", 8, None, None, None, False),
        (3, 1, "0001", 8, 7.0, None, None, True),
        (4, None, "0006", 1, None, None, None, False),
        (5, 0, "0001", 1, None, None, None, False),
    ]
    violations = read_export(
        get_export_path(tmp_path, "constructed_identity_violations")
    )
    expected = [("1", "intram"), ("3", "research_expend"), ("3", "sal_oth_expend")]
    assert (
        sorted((record["reference"], record["rule"]) for record in violations)
        == expected
    )
    with pytest.raises(DataError, match="rejected_constructions: 1 rows"):
        apply_constructions(spark, data_dir, Settings(strict=True))


def test_corrected_postcode_is_kept_when_missing_from_directory(spark, tmp_path):
    frozen_rows = [row(1, 0, q601="zz9 9zz"), row(2, 0), row(3, 0, q601="zz9 9zz")]
    patches = (
        patch(1, 0, q601="ab12cd"),
        patch(2, 0, q601="zz1 1zz"),
        patch(9, 0, q601="ab12cd"),
    )
    edits = numbered(*(edit | {"edit_file": "postcode"} for edit in patches))
    data_dir = write_inputs(
        tmp_path / "in", frozen_responses=frozen_rows, analyst_edits=edits, **LOOKUPS
    )
    corrected_df = postcode_corrections(spark, data_dir, Settings(folder=str(tmp_path)))
    assert values(corrected_df, "reference", "postcodes_harmonised", "itl1") == [
        (1, "AB1  2CD", "N"),
        (2, "ZZ1  1ZZ", None),
        (3, None, None),
    ]
    assert [
        record["reason"]
        for record in read_export(
            get_export_path(tmp_path, "rejected_postcode_patches")
        )
    ] == ["unmatched"]
    assert (
        read_report(tmp_path, "patched_postcodes_without_geography")["row_count"] == 1
    )


def test_unmatched_reference_list_unit_raises_in_strict_mode(spark, tmp_path):
    flags = numbered(
        {"reference": 1},
        {"reference": 1},
        {"reference": 9},
        flag_file="ref_list",
        formtype="1",
        cellnumber=3,
    )
    data_dir = write_inputs(
        tmp_path, frozen_responses=[row(1, 0), row(2, 0)], analyst_flags=flags
    )
    assert values(reference_list_override(spark, data_dir)) == [
        (1, 0, 817, "L", True),
        (2, 0, 1, "C", False),
    ]
    with pytest.raises(DataError, match="absent_listed_units"):
        reference_list_override(spark, data_dir, Settings(strict=True))


CELL = {"cell_no": 1, "uni_count": 5, "uni_employment": 50}


def test_lookup_joins_do_not_drop_or_duplicate_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        frozen_responses=[
            row(1, 0),
            row(2, 0, q201=99, cellnumber=4, q601="nowhere at all"),
        ],
        code_lookups=[
            *CODE_LOOKUPS,
            *CODE_LOOKUPS,
            {"mapper": "pg_num_alpha", "from_code": "1", "to_code": "Z"},
        ],
        unit_owners=[{"ruref": 1, "ultfoc": " "}],
        cell_universe=[CELL],
        postcode_directory=POSTCODES,
    )
    assert values(map_responses(spark, data_dir, Settings(folder=str(tmp_path)))) == [
        (1, 0, 1, "A", "GB", 5, 50, "HO1  1ME", "south", "S2", "S", "area_se"),
        (2, 0, 99, None, "GB", None, None, None, None, None, None, "area_se"),
    ]
    assert [
        record["targets"]
        for record in read_export(get_export_path(tmp_path, "lookup_conflicts"))
    ] == ['["A","Z"]']
    with pytest.raises(DataError, match="1 cells have no population"):
        map_responses(spark, data_dir, Settings(strict=True))


@pytest.mark.parametrize(
    ("cells", "check"),
    [([CELL, CELL], "unique_grain"), ([CELL | {"cell_no": 818}], "cell_range")],
)
def test_mapping_raises_on_invalid_cell_universe(spark, tmp_path, cells, check):
    with pytest.raises(DataError, match=f"cell_universe fails {check}"):
        map_responses(spark, write_inputs(tmp_path, cell_universe=cells))
