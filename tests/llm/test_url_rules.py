import random
import re

from grossup.llm.__main__ import main
from grossup.llm.url_rules import judge_urls
from tests.llm.corpus import collect_sorted, stored, table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force_across_many_ranges(spark, at_scale):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/😀"], k=rng.randint(0, 3))
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [
        f"http://{''.join(random_host_and_path())}{rng.choice(['', '?q=/a', '#/a'])}"
        for _ in range(600)
    ]
    urls += ["https://a.ab/a/a"] * 300
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://AB.A/A",
        "x://É/",
        "x://a:80/a",
        "x://a?u=y://ab/",
        "x://a./a",
        "x://.a/a\n",
    ]
    result = collect_sorted(
        judge_urls(
            table(spark, PAGES_SCHEMA, enumerate(urls)),
            table(spark, RULES_SCHEMA, rules),
        ),
        "page_id",
    )
    assert [tuple(row)[2:] for row in result] == [
        reference_verdict(url, rules) for url in urls
    ]


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        ("x.org", "/a", "allow"),
        ("org", "/abc", "block"),
        ("Net", None, "allow"),
        ("net", "", "block"),
    ]
    rules += [(None, "/", "allow"), ("com", "/", None)]
    pages_df = table(
        spark, PAGES_SCHEMA, enumerate(["h://x.org/abc", "h://net", "h://com/"])
    )
    result = collect_sorted(
        judge_urls(pages_df, table(spark, RULES_SCHEMA, rules), default="review"),
        "page_id",
    )
    assert [(row.rule, row.verdict) for row in result] == [
        ("x.org/a", "allow"),
        ("net", "block"),
        (None, "review"),
    ]


def test_handles_duplicate_rows_null_ids_long_urls_and_conflicting_columns(spark):
    long_url = "h://" + "a." * 50_000 + "org/" + "b" * 100_000
    rows = [
        (1, "h://org/b"),
        (1, "h://org/b"),
        (1, "h://com/"),
        (None, long_url),
        (None, None),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS key", "2 AS found", "3 AS row_key", "4 AS verdict"
    )
    result = judge_urls(
        pages_df, table(spark, RULES_SCHEMA, [("org", "/b", "block")])
    ).collect()
    assert sorted(row.verdict for row in result) == [
        "allow",
        "allow",
        "block",
        "block",
        "block",
    ]
    assert {(row.key, row.found, row.row_key) for row in result} == {(1, 2, 3)}


def test_handles_empty_pages_or_rules(spark):
    assert (
        judge_urls(
            table(spark, PAGES_SCHEMA, []),
            table(spark, RULES_SCHEMA, [("org", "/", "block")]),
        ).collect()
        == []
    )
    assert (
        judge_urls(
            table(spark, PAGES_SCHEMA, [(1, "h://org/")]),
            table(spark, RULES_SCHEMA, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, str(tmp_path / "verdicts.parquet")])
    assert len(stored(str(tmp_path), "verdicts")) == len(stored(small_dir, "pages"))
