"""Tests for diffing run outputs with duplicate keys."""

import random
from collections import Counter

from grossup.operators import run_diff
from grossup.operators.run_diff import diff_runs
from tests.support import make_df, values

SCHEMA = {"key": "string", "cells": "string", "spend": "double"}


def table(spark, rows):
    return make_df(spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in rows])


def test_self_diff_is_empty_with_duplicate_and_null_keys(spark):
    df = table(
        spark,
        [("large", f"site {i % 7}", i % 30) for i in range(100)]
        + [(None, None, float("nan"))] * 2,
    )
    assert values(diff_runs(df, df, ["key"])) == []


def test_identical_rows_are_excluded_and_remaining_rows_compared_in_order(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(run_diff, "COPIES_PER_STEP", 2)
    shared = [(key, "z", i) for key in ("near", "moved", "grew") for i in range(3)]
    old = [
        *shared,
        *[("near", "a", 1.0005)] * 5,
        ("near", "b", 1.0),
        ("moved", "a", 1.5),
        *[("gone", "a", 2.0)] * 2,
    ]
    new = [
        *shared,
        *[("near", "a", 1.0)] * 5,
        ("near", "b", 1.0005),
        ("moved", "b", 1.5),
        ("grew", "z", 0.0),
    ]
    old = old + [("blank", None, None)]
    new = new + [("blank", "", 0.0)] * 2
    assert values(
        diff_runs(table(spark, old), table(spark, new), ["key"], shown=["spend"])
    ) == [
        ("blank", "different", [], None, 0.0),
        ("gone", "old_only", None, 4.0, None),
        ("grew", "different", ["cells"], 3.0, 3.0),
        ("moved", "different", ["cells"], 4.5, 4.5),
    ]


def test_diff_matches_multiset_symmetric_difference(spark):
    rng = random.Random(0)
    old, new = (
        [(str(rng.randrange(150)), rng.choice("ab"), 1.0) for _ in range(300)]
        for _ in range(2)
    )
    symmetric_diff = (Counter(old) - Counter(new)) + (Counter(new) - Counter(old))
    old, new = table(spark, old), table(spark, new)
    assert values(diff_runs(old, new, ["key"]), "key") == sorted(
        {row[:1] for row in symmetric_diff}
    )
    assert values(diff_runs(old, new, list(SCHEMA)), *SCHEMA) == sorted(symmetric_diff)


def test_floating_point_noise_in_one_column_does_not_misalign_rows(spark):
    schema = {"key": "string", "share": "double", "spend": "double"}
    rng = random.Random(1)
    old, new = (
        make_df(
            spark,
            schema,
            [
                {"key": "a", "share": 0.3 + rng.gauss(0, 1e-12), "spend": i}
                for i in range(50)
            ],
        )
        for _ in range(2)
    )
    assert values(diff_runs(old, new, ["key"])) == []
    assert values(diff_runs(old, new, ["key"], tolerance=0), "outcome") == [
        ("different",)
    ]
