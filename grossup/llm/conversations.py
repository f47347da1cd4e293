"""Repair structural errors in conversations: blank, duplicate and truncated turns, and out-of-order roles.

Conversations are processed in *parts* with a bounded number of turns, and most fit in one. The parts of a longer
conversation are searched independently for every *route* (a pair of entry and exit states). A tree reduction then
selects each part's route, so the result is identical to a single search over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, sha2, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from grossup.errors import SettingsError
from grossup.llm import edit_search as edits
from grossup.llm.batches import with_arrow_columns
from grossup.llm.edit_search import (
    ROUTES,
    FULL_CONVERSATION_ROUTE,
    EditCosts,
    EditSearch,
)
from grossup.llm.hot_keys import skew_safe_join, with_group_aggregates
from grossup.operators.frames import aggregate, with_columns
from grossup.operators.ranking import rank_within_groups
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

# Bounds the recursion depth, since the search recurses once per edit in a part.
MAX_PART_TURNS = 256
PARTS_PER_BRANCH = 256

PART = ("conversation", "part", "n_parts")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
OPTIONS = "options array<array<long>>"
NO_TURN = "cast(NULL AS struct<turn:long,initial:string>)"

LAST_CHARACTER = r"right(trim(TRAILING ' \t\n\u000b\u000c\r' FROM turn.text), 1)"
FAULT = f"""CASE WHEN NOT turn.text RLIKE r'[^ \\x09-\\x0D]' THEN '{edits.BLANK}'
    WHEN turn.seen THEN '{edits.DUPLICATE}'
    WHEN right(turn.text, 1) IN ('.', '!', '?') OR {LAST_CHARACTER} IN ('.', '!', '?') THEN '{edits.SOUND}'
    ELSE '{edits.TRUNCATED}' END"""
INITIAL = "if(left(turn.role, 1) IN ('s', 'u', 'a'), left(turn.role, 1), '?')"


@releasing_scratch
def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 64
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` at minimum edit cost, returning one row per part.

    Each row has ``conv_id``, the index ``part`` out of ``n_parts``, the repaired ``turns``, the edit codes as
    ``audit``, their ``cost``, and error counts: ``gaps`` in the numbering, ``blank``, ``duplicate`` and
    ``truncated`` turns, and ``illegal`` role transitions. A turn is deleted (D), inserted empty (I), kept (K)
    or relabelled with the expected role (R). Blank and duplicate turns are always deleted. Cost ties are broken by
    the ASCII order of ``audit``. Roles are compared by first letter. The repair does not depend on ``part_turns``.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated as empty, and
    long texts are compared in full. Repeated rows count as duplicates. Rows with a null id form one conversation.
    Empty input gives empty output, and other columns are dropped.
    """
    if min(costs) < 0 or costs.insert < 1 or not 1 <= part_turns <= MAX_PART_TURNS:
        raise SettingsError(
            f"no cost may be negative, no insertion free, and a part has 1 to {MAX_PART_TURNS} turns"
        )
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn)",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    part_counts = aggregate(
        rows, ["conversation"], n_parts=f"ceil(count(*) / {part_turns})"
    )
    long_convs = materialise(part_counts.where("n_parts > 1"), "long_conversations")
    short_repairs = _apply_repairs(
        _build_single_parts(
            rows.join(broadcast_if_small(long_convs), "conversation", "anti")
        ),
        costs,
    )
    if long_convs.isEmpty():
        return short_repairs
    return short_repairs.unionByName(
        _apply_repairs(
            _with_routes(
                _split_long_conversations(rows, long_convs, part_turns), costs
            ),
            costs,
        )
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn. ``part`` and ``place`` give the order; inserted turns have a null ``turn``."""
    exploded = parts.selectExpr(
        "conv_id", "part", "posexplode(turns) AS (place, repaired)"
    )
    return exploded.select("conv_id", "part", "place", "repaired.*")


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit and the ``repaired_sha256`` of its ``role:text`` lines.

    The digest must be computed sequentially, so each long conversation is streamed through one task part by part.
    """
    lines = parts.withColumn(
        "lines", expr("transform(turns, turn -> turn.role || ':' || turn.text)")
    ).drop("turns")
    digest = sha2(array_join("lines", "\n"), 256).alias("repaired_sha256")
    short_summaries = lines.where("n_parts = 1").select(
        "conv_id", *COUNTS, "audit", digest
    )
    schema = to_arrow_schema(short_summaries.schema)

    def summarise_conversation(conv_id: object, sorted_parts: Iterator[dict]) -> dict:
        counts = Counter()
        audits = []
        hasher = hashlib.sha256()
        separator = ""
        for part in sorted_parts:
            counts.update({name: part[name] for name in COUNTS})
            audits.append(part["audit"])
            for line in part["lines"]:
                hasher.update((separator + line).encode())
                separator = "\n"
        return {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            lambda part: part["conv_id"],
        )
        for summaries in batched(
            (summarise_conversation(*group) for group in conversations),
            PARTS_PER_BRANCH,
        ):
            yield pa.RecordBatch.from_pylist(list(summaries), schema)

    long_parts = (
        lines.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return short_summaries.unionByName(
        long_parts.mapInArrow(summarise_partition, short_summaries.schema)
    )


def _with_turn_features(parts: DataFrame) -> DataFrame:
    """Add the role ``initials`` and ``faults`` codes that the search needs, so that no text has to leave the JVM."""
    initials, faults = (
        f"array_join(transform(turns, turn -> {code_expr}), '')"
        for code_expr in (INITIAL, FAULT)
    )
    return with_columns(parts, initials=initials, faults=faults)


def _build_single_parts(rows: DataFrame) -> DataFrame:
    """Build one part per conversation. The input must contain only short conversations."""
    sorted_turns = "sort_array(collect_list(struct(turn, role, text)))"
    grouped = aggregate(rows, ["conversation"], turns=sorted_turns)
    is_duplicate = "exists(slice(turns, 1, place), earlier -> earlier.role = turn.role AND earlier.text = turn.text)"
    flagged_turns = f"transform(turns, (turn, place) -> struct(turn.turn, turn.role, turn.text, {is_duplicate} AS seen))"
    parts = with_columns(
        grouped,
        turns=flagged_turns,
        part="0L",
        n_parts="1L",
        route=str(FULL_CONVERSATION_ROUTE),
        before=NO_TURN,
    )
    return _with_turn_features(parts)


def _split_long_conversations(
    rows: DataFrame, long_convs: DataFrame, part_turns: int
) -> DataFrame:
    """Split the conversations in ``long_convs`` into parts, ranking their turns with a range-partitioned sort."""
    # The source partition id is a tiebreaker that lets the sort split large runs of identical rows.
    long_turns = skew_safe_join(rows, long_convs, ["conversation"], "turn").withColumn(
        "origin", spark_partition_id()
    )
    ranked = rank_within_groups(
        materialise(long_turns, "long_turns"),
        ["conversation"],
        ["turn", "role", "text", "origin"],
    )
    hashed = ranked.withColumn("wording", sha2("text", 256))
    with_first_rank = with_group_aggregates(
        hashed,
        ["conversation", "role", "wording"],
        "value_rank",
        first="min(value_rank)",
    )
    assigned = with_columns(
        with_first_rank,
        part=f"(value_rank - 1) div {part_turns}",
        seen="value_rank > first",
    )
    parts = aggregate(
        assigned, PART, turns="sort_array(collect_list(struct(turn, role, text, seen)))"
    )
    return materialise(_with_turn_features(parts), "parts")


def _with_routes(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's ``route``, and the last turn of the previous part as ``before``."""

    def search_routes(*columns: pa.Array) -> tuple:
        find_options = cache(
            lambda *args: edits.ranked(edits.find_repairs_by_route(*args, costs))
        )
        return (list(map(find_options, *(column.to_pylist() for column in columns))),)

    features = parts.select(*PART, "initials", "faults")
    searched = with_arrow_columns(
        features,
        search_routes,
        OPTIONS,
        "initials",
        "faults",
        expr("part = n_parts - 1"),
    )
    last_turn = (
        "struct(element_at(turns.turn, -1) AS turn, right(initials, 1) AS initial)"
    )
    previous_turns = parts.selectExpr(
        "conversation", "part + 1 AS part", f"{last_turn} AS before"
    )
    routes = _resolve_routes(searched.select(*PART, "options")).join(
        previous_turns, ["conversation", "part"], "left"
    )
    return parts.join(
        broadcast_if_small(materialise(routes, "routes")), ["conversation", "part"]
    )


def _resolve_routes(parts: DataFrame) -> DataFrame:
    """Select each part's ``route`` by recursively merging consecutive parts into branches until one remains."""

    def chain_parts(runs: pa.Array) -> tuple:
        chains = list(map(edits.chain_routes, runs.to_pylist()))
        return list(map(edits.ranked, chains)), [
            [best and best[2] for best in options] for options in chains
        ]

    parent_columns = {
        "part": f"part div {PARTS_PER_BRANCH}",
        "n_parts": f"ceil(n_parts / {PARTS_PER_BRANCH})",
    }
    sorted_options = "sort_array(collect_list(struct(place, options))).options"
    grouped = aggregate(
        with_columns(parts, parent_columns, place="part"), PART, runs=sorted_options
    )
    branches = with_arrow_columns(
        grouped, chain_parts, f"{OPTIONS}, routes array<array<int>>", "runs"
    ).drop("runs")
    branches = materialise(branches, "branches")

    resolved = with_columns(
        branches.where("n_parts = 1"), route=str(FULL_CONVERSATION_ROUTE)
    )
    if not (pending := branches.where("n_parts > 1")).isEmpty():
        resolved = resolved.unionByName(
            pending.join(
                _resolve_routes(pending.drop("routes")), ["conversation", "part"]
            )
        )
    children = resolved.selectExpr(
        "conversation", "part", "posexplode(routes[route]) AS (place, route)"
    )
    return children.selectExpr(
        "conversation", f"part * {PARTS_PER_BRANCH} + place AS part", "route"
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Find the minimum-cost edits for each part's route and apply them."""

    def repair_part(initials: str, faults: str, route: int, is_last: bool) -> tuple:
        entry_state, exit_state = ROUTES[route]
        cost, audit = EditSearch(
            initials, faults, None if is_last else exit_state, costs
        ).cheapest(entry_state)
        return (
            cost,
            audit,
            list(edits.iter_repaired_turns(initials, audit, entry_state)),
        )

    def repair_batch(*columns: pa.Array) -> tuple:
        return tuple(
            zip(*map(cache(repair_part), *(column.to_pylist() for column in columns)))
        )

    schema = "cost long, audit string, steps array<struct<place:int,role:string>>"
    repairs = with_arrow_columns(
        parts,
        repair_batch,
        schema,
        "initials",
        "faults",
        "route",
        expr("part = n_parts - 1"),
    )

    def count_faults(fault: str) -> str:
        return f"bigint(length(faults) - length(replace(faults, '{fault}')))"

    gap_size = (
        "greatest(turn.turn - if(place = 0, before.turn, turns[place - 1].turn) - 1, 0)"
    )
    illegal_transition = "(?!su|ua|au).(?=.)"
    source = "get(turns, step.place)"
    repaired = f"struct({source}.turn AS turn, coalesce(step.role, {source}.role) AS role, coalesce({source}.text, '') AS text)"
    return repairs.selectExpr(
        "conversation.conv_id",
        "part",
        "n_parts",
        f"aggregate(transform(turns, (turn, place) -> {gap_size}), 0L, (total, more) -> total + more) AS gaps",
        f"{count_faults(edits.BLANK)} AS blank",
        f"{count_faults(edits.DUPLICATE)} AS duplicate",
        f"{count_faults(edits.TRUNCATED)} AS truncated",
        f"bigint(regexp_count(concat_ws('', before.initial, initials), '{illegal_transition}')) AS illegal",
        "cost",
        "audit",
        f"transform(steps, step -> {repaired}) AS turns",
    )
