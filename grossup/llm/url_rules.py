"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing a host's labels maps the host and all its subdomains to one key interval, such as all keys that
start with ``org.example.``. A path prefix maps to an interval in the same way. These intervals can nest but never
partially overlap, so a sweep over the sorted keys can track the matching rules on a stack. The first sweep finds
the rule hosts that match each URL, and the second matches those hosts' path rules. The rules are never broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    last,
    lit,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    translate,
)

from grossup.llm.documents import attach, row_key
from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sweep event types. They are sorted in descending order so that an interval opens before points with the same key.
PUSH, POINT, POP = 1, 0, -1


@releasing_scratch
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add each page's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``pages`` has ``page_id`` and ``url``. ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then block. If none matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``, and neither has a length limit. A
    rule with a null path matches every path, and one with a null host or verdict is ignored. Duplicate rows
    and rows with null ids are processed like any other.
    Empty input gives empty output. Other columns are preserved unless they share an output's name.
    """
    join_key = row_key("page_id", "url")
    host, path = (
        regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        join_key.alias("row_key"), _host_key(host).alias("key"), path.alias("path")
    ).distinct()

    rule_path = coalesce("path", lit(""))
    keyed_rules = rules.dropna(subset=["host", "verdict"]).select(
        _host_key(col("host")).alias("host_key"),
        _path_key(_host_key(col("host")), rule_path).alias("key"),
        concat(_ascii_lower(col("host")), rule_path).alias("rule"),
        "verdict",
    )
    # max() resolves conflicting verdicts for a rule to "block", which sorts after "allow".
    unique_rules = materialise(
        aggregate(keyed_rules, ["host_key", "key", "rule"], verdict="max(verdict)"),
        "rules",
    )

    host_matches = match_prefixes(
        urls, unique_rules.selectExpr("host_key AS key").distinct()
    )
    url_hosts = host_matches.select(
        "row_key", "path", explode("stack").alias("host_key")
    )
    paths = url_hosts.select(
        "row_key", _path_key(col("host_key"), col("path")).alias("key")
    )
    longest_prefixes = match_prefixes(paths, unique_rules.select("key")).selectExpr(
        "row_key", "element_at(stack, -1) AS key"
    )
    matched_rules = skew_safe_join(longest_prefixes, unique_rules, ["key"], "row_key")
    best_rule_expr = "max(struct(length(rule) AS chars, length(host_key) AS host_chars, rule, verdict))"
    return attach(
        pages,
        aggregate(matched_rules, ["row_key"], best=best_rule_expr),
        lambda matched: {
            "host": _ascii_lower(host),
            "path": path,
            "rule": matched["best"]["rule"],
            "verdict": coalesce(matched["best"]["verdict"], lit(default)),
        },
        join_key,
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, UPPER_CASE, UPPER_CASE.lower())


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(_ascii_lower(host), r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Join host key and path with ``?``. Hosts never contain it, so a host's paths never sort among its subdomains'."""
    return concat(host_key, lit("?"), path)


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``points`` whose ``key`` starts with any of the distinct ``prefixes``, listing the matches in ``stack``.

    Points and interval endpoints are range-partitioned together, with ``row_key`` splitting hot keys to limit skew.
    An interval that spans partitions is pushed again at the start of each, so partitions are swept independently.
    """
    binary_key = "CAST(key AS BINARY)"
    # Byte 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with that prefix.
    endpoints = prefixes.selectExpr(
        "key",
        f"stack(2, {binary_key}, {PUSH}, {binary_key} || X'FF', {POP}) AS (at, step)",
    )
    point_events = points.selectExpr("*", f"{binary_key} AS at", f"{POINT} AS step")
    partitioned_df = point_events.unionByName(
        endpoints, allowMissingColumns=True
    ).repartitionByRange("at", desc("step"), "row_key")
    events = materialise(
        partitioned_df.withColumn("range_no", spark_partition_id()), "events"
    )

    spans = aggregate(
        events.filter(f"step != {POINT}"),
        ["key"],
        opened="min(range_no)",
        closed="max(range_no)",
    )
    carryover_events = spans.filter("opened < closed").selectExpr(
        "key",
        f"{binary_key} AS at",
        f"{PUSH} AS step",
        "explode(sequence(opened + 1, closed)) AS range_no",
    )
    events = events.unionByName(carryover_events, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("range_no")
        .orderBy("at", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        events.filter(f"step != {POINT}")
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    stack_entries = [
        last(
            expr(f"if(step = {PUSH} AND depth = {level}, key, NULL)"), ignorenulls=True
        ).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    events_with_stack = events.withColumn("depth", depth).withColumn(
        "stack", F.slice(array(*stack_entries), 1, col("depth"))
    )
    return events_with_stack.filter(f"step = {POINT} AND depth > 0").select(
        *points.columns, "stack"
    )
