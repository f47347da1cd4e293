"""Score how much each term discloses about a protected entity, from corpus co-occurrence (after Sanchez and Batet, 2016).

The disclosure score is PMI(entity; term) / IC(entity), the fraction of the entity's information content that the term
reveals. It is estimated from document-level co-occurrence, regardless of distance within the document. The score is 1
when the term never occurs without the entity, and 0 when the two are independent. A *form* is a term or a
generalisation; a document contains a generalisation if it contains any term under it. Forms are stored as 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    substring,
    transform,
    when,
    xxhash64,
)

from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate, with_columns
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"

# Relax pruning bounds by this factor so that floating-point error cannot drop a score exactly at a threshold.
BOUND_SLACK = 1 - 1e-9


def stem(term: Column) -> Column:
    """Generalise a term to its three-character prefix, or return null if it has three characters or fewer."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for treating a term as revealing, and the rule for generalising it."""

    # Disclosure score at which a term is sanitised, in documents with and without personal data respectively.
    threshold: float = 0.8
    threshold_elsewhere: float = 0.99

    # Minimum distinct texts in which a term and an entity co-occur. At 1, every rare word would appear revealing.
    min_support: int = 3

    # Fallback for lowercase terms missing from the taxonomy: returns the broader form, or null.
    generalise: Callable[[Column], Column] = stem


class GeneralisationHierarchy:
    """Map terms to their ancestors using a ``taxonomy`` of ``term`` and ``broader``, falling back to ``rule``."""

    def __init__(
        self, rule: Callable[[Column], Column], taxonomy: DataFrame | None = None
    ):
        self.rule = rule
        self.ladders = None if taxonomy is None else _build_ancestor_paths(taxonomy)

    def rungs(self, terms: DataFrame) -> DataFrame:
        """Return one row per ``term`` and ``broader`` form, with its zero-based ``height`` in the ancestor path."""
        ancestors = array_compact(array(self.rule(col("term"))))
        if self.ladders is not None:
            terms = terms.join(self.ladders, "term", "left")
            ancestors = coalesce("ladder", ancestors)
        return terms.select("term", posexplode(ancestors).alias("height", "broader"))

    def forms(self, texts: DataFrame) -> DataFrame:
        """Return each ``form`` per ``row_key``, with ``copies`` summing to the number of rows with that key."""

        def hash_forms(terms: Column) -> Column:
            return transform(
                array_union(terms, array_compact(transform(terms, self.rule))), form_of
            )

        form_hash = explode(transform(array(extract_distinct_terms()), hash_forms)[0])
        forms = texts.select("row_key", form_hash.alias("form"), lit(1).alias("copies"))
        if self.ladders is None:
            return forms
        forms = materialise(
            aggregate(forms, ["row_key", "form"], copies="count(*)"), "forms"
        )
        ancestors = self.ladders.select(
            form_of("term").alias("form"), explode("ladder").alias("broader")
        )
        broader_forms = skew_safe_join(forms, ancestors, ["form"], "row_key").select(
            "row_key", form_of(lower("broader")), "copies"
        )
        return aggregate(
            forms.union(broader_forms), ["row_key", "form"], copies="max(copies)"
        )


def form_of(term: str | Column) -> Column:
    return xxhash64(term)


def extract_lowercase_terms(text_col: str = "text") -> Column:
    return regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0)


def extract_distinct_terms() -> Column:
    return array_distinct(extract_lowercase_terms())


@releasing_scratch
def revealing_forms(
    texts: DataFrame,
    mentioned: DataFrame,
    generalisations: GeneralisationHierarchy,
    disclosure: DisclosurePolicy,
) -> DataFrame:
    """Return each ``form`` that reaches a threshold, with its maximum score over all entities as ``disclosed``.

    ``mentioned`` has one row per ``entity`` and ``row_key`` containing it, with that row's ``copies``.
    Three optimisations avoid a cross join of each text's entities and terms without changing any score. Identical
    texts are deduplicated and counted. Entities that occur in exactly the same texts, as in an address list, are merged
    into one *group*. Forms are counted first and only paired with groups for which they are rare enough to qualify.
    """
    num_docs = texts.count()
    min_threshold = min(disclosure.threshold, disclosure.threshold_elsewhere)
    has_support = col("support") >= disclosure.min_support
    protected_texts = _find_protected_texts(
        mentioned, has_support & (col("with_entity") < num_docs)
    )
    if protected_texts.isEmpty():
        return protected_texts.selectExpr("0L AS form", "0D AS disclosed")

    # Use one representative row per text. If that row is duplicated the counts are inflated, which only weakens pruning.
    representatives = texts.join(
        broadcast_if_small(protected_texts.select("row_key", "copies")), "row_key"
    )
    text_forms = generalisations.forms(
        with_columns(representatives, row_key="struct(row_key.content, copies)")
    )
    text_forms = materialise(text_forms.select("row_key.*", "form"), "held_forms")
    candidates = aggregate(
        text_forms, ["form"], with_any="sum(copies)", support="count(*)"
    ).filter(has_support)
    form_counts = aggregate(
        generalisations.forms(texts), ["form"], with_form="sum(copies)"
    ).join(candidates, "form")

    def build_bound_filter(min_count: str | int, max_count: str | int) -> str:
        return f"least({max_count}, with_any) / with_form >= pow({min_count} / {num_docs}, {1 - min_threshold}) * {BOUND_SLACK}"

    count_range = protected_texts.selectExpr(
        "min(array_min(groups.with_entity))", "max(array_max(groups.with_entity))"
    ).first()
    rare_forms = materialise(
        form_counts.filter(build_bound_filter(*count_range)).drop("support"),
        "rare_forms",
    )
    forms_agg = "collect_set(struct(form, with_form, with_any))"
    by_text = aggregate(
        skew_safe_join(text_forms, rare_forms, ["form"], "content"),
        ["content"],
        forms=forms_agg,
    ).join(protected_texts, "content")
    cooccurrences = by_text.selectExpr("copies", "forms", "inline(groups)").selectExpr(
        "* EXCEPT (forms)", "inline(forms)"
    )
    pairs = aggregate(
        cooccurrences.filter(build_bound_filter("with_entity", "with_entity")),
        ["group", "with_entity", "form", "with_form"],
        with_both="sum(copies)",
        support="count(*)",
    )
    # PMI = IC(entity) + ln P(entity | form). Entities present in every document have zero IC and were filtered out above.
    score_expr = f"1 + ln(with_both / with_form) / ln({num_docs} / with_entity)"
    scores = aggregate(
        pairs.filter(has_support), ["form"], disclosed=f"max({score_expr})"
    )
    return materialise(
        scores.filter(col("disclosed") >= min_threshold), "revealing_forms"
    )


def _find_protected_texts(mentioned: DataFrame, is_protected: Column) -> DataFrame:
    """Return ``content``, ``copies``, ``groups`` and one ``row_key`` for each distinct text with a protected entity."""
    with_content = with_columns(mentioned, content="row_key.content")
    entity_texts = materialise(
        aggregate(
            with_content,
            ["entity", "content"],
            copies="sum(copies)",
            row_key="min(row_key)",
        ),
        "held",
    )
    entity_aggs = {
        "with_entity": "sum(copies)",
        "support": "count(*)",
        "group": "bit_xor(xxhash64(content))",
    }
    entities = materialise(
        aggregate(entity_texts, ["entity"], entity_aggs).filter(is_protected),
        "entities",
    )
    text_aggs = {
        "copies": "max(copies)",
        "groups": "collect_set(struct(group, with_entity))",
        "row_key": "min(row_key)",
    }
    return materialise(
        aggregate(
            skew_safe_join(entity_texts, entities, ["entity"], "content"),
            ["content"],
            text_aggs,
        ),
        "holders",
    )


@releasing_scratch
def _build_ancestor_paths(taxonomy: DataFrame) -> DataFrame:
    """Return each ``term`` with its ancestor path (``ladder``), following the smallest parent and stopping at cycles."""
    edges = taxonomy.selectExpr("lower(term) AS top", "broader").filter(
        "top <> lower(broader)"
    )
    parents = materialise(aggregate(edges, ["top"], broader="min(broader)"), "taxonomy")
    paths = frontier = parents.selectExpr("top AS term", "array(broader) AS ladder")
    while not frontier.isEmpty():
        with_parent = skew_safe_join(
            with_columns(frontier, top="lower(element_at(ladder, -1))"),
            parents,
            ["top"],
            "term",
        )
        unvisited = with_parent.filter(
            "lower(broader) <> term AND NOT array_contains(ladder, broader)"
        )
        frontier = materialise(
            unvisited.selectExpr("term", "array_append(ladder, broader) AS ladder"),
            "ladders",
        )
        paths = paths.union(frontier)
    return materialise(
        aggregate(paths, ["term"], ladder="max_by(ladder, size(ladder))"), "ladders"
    )
