"""Redact personally identifiable information (PII) and the terms that could disclose it.

Protected entities are regex matches plus a caller-supplied list. ``disclosure`` determines which terms reveal them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from grossup.llm.disclosure import (
    TERM_PATTERN,
    TERM_CHARACTER,
    DisclosurePolicy,
    GeneralisationHierarchy,
    extract_distinct_terms,
    form_of,
    extract_lowercase_terms,
    revealing_forms,
)
from grossup.llm.documents import attach, select_keyed_texts
from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate, with_columns
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LISTED_KIND, TERM_KIND = "entity", "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,replacement:string>>"

# Maximum term hashes per text for the array_contains prefilter. Above this, filtering is left to a later join.
MAX_SCANNED_FORMS = 256

DIGITS = "regexp_extract_all(value, '[0-9]', 0)"
LUHN_SUM = f"""aggregate(
    transform(reverse({DIGITS}), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, part) -> total + if(part > 9, part - 9, part))"""
IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> double(part) <= 255)
    WHEN 'card' THEN size({DIGITS}) BETWEEN 13 AND 19 AND {LUHN_SUM} % 10 = 0
    WHEN 'phone' THEN size({DIGITS}) BETWEEN 9 AND 15
    ELSE true END"""
ENTITY_HASH = f"xxhash64(kind, if(kind IN ('card', 'phone'), array_join({DIGITS}, ''), lower(value)))"


@releasing_scratch
def sanitise(
    docs: DataFrame,
    disclosure: DisclosurePolicy = DisclosurePolicy(),
    protected: DataFrame | None = None,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add ``sanitised_text`` and the redacted ``spans`` (kind, start, end, replacement), sorted by start.

    Emails, IP addresses, card numbers and phone numbers are replaced with a placeholder for their kind. So is each
    ``entity`` in ``protected``: a name or phrase, matched by its terms ignoring case and punctuation. A term that
    reveals any of these is generalised to its nearest non-revealing ancestor in ``taxonomy`` (``term``,
    ``broader``), or redacted if there is none. Thresholds are inclusive. Span offsets are in code points.
    Spans may overlap: all are listed, and their union is redacted.

    Null and empty texts have no spans and are unchanged. Long texts are not truncated; beyond its length, the cost
    of a text is its number of rare terms times its number of entities that recur in distinct sets of texts.
    Duplicate rows count towards frequencies but not support, and get the same result, as do rows with a null id.
    Null entries in ``protected`` and ``taxonomy`` are ignored. Empty input returns an empty DataFrame.
    Other columns are preserved unless they share a name with an output column.
    """
    texts = select_keyed_texts(docs)
    hierarchy = GeneralisationHierarchy(disclosure.generalise, taxonomy)
    mentions = (
        _find_pii_mentions(texts)
        if protected is None
        else _find_pii_mentions(texts).unionByName(
            _find_protected_mentions(texts, protected)
        )
    )
    mentions = materialise(mentions, "mentions")
    doc_entities = mentions.selectExpr(
        f"{ENTITY_HASH} AS entity", "row_key", "copies"
    ).distinct()
    spans = _mentions_to_edits(mentions)
    revealing_hashes = revealing_forms(texts, doc_entities, hierarchy, disclosure)
    if revealing_hashes.isEmpty():
        spans = spans.withColumn("disclosed", lit(1.0))
    else:
        spans = spans.unionByName(
            _find_revealing_term_spans(texts, revealing_hashes, hierarchy),
            allowMissingColumns=True,
        )

    is_mention = col("kind") != TERM_KIND
    threshold = when(
        bool_or(is_mention).over(Window.partitionBy("row_key")), disclosure.threshold
    )
    with_threshold = spans.withColumn(
        "threshold", threshold.otherwise(disclosure.threshold_elsewhere)
    )
    redacted_spans = _with_previous_max_end(
        with_threshold.filter(is_mention | (col("disclosed") >= col("threshold")))
    )
    output_spans = redacted_spans.filter(
        is_mention | (col("end") > col("hidden_before"))
    )
    sorted_spans_sql = (
        "sort_array(collect_list(struct(start, hidden_before, end, kind, replacement)))"
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        fields = ("kind", "start", "end", "replacement")
        span_structs = transform(
            result["spans"],
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )
        return {
            "spans": coalesce(span_structs, array().cast(SPANS_SCHEMA)),
            "sanitised_text": when(result.isNull(), col("text")).otherwise(
                _replace_spans(result["spans"])
            ),
        }

    return attach(
        docs,
        aggregate(output_spans, ["row_key"], spans=sorted_spans_sql),
        build_output_columns,
    )


def build_masking_edits(docs: DataFrame) -> DataFrame:
    """Return the edits (``doc_id``, ``start``, ``end``, ``replacement``) that mask PII pattern matches.

    Edits within a text never overlap. Null and empty texts produce no edits, long texts are not truncated, and
    duplicate rows produce one set of edits. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    spans = _with_previous_max_end(
        _mentions_to_edits(_find_pii_mentions(select_keyed_texts(docs)))
    ).filter("end > hidden_before")
    return spans.selectExpr(
        "row_key.id AS doc_id",
        "greatest(start, hidden_before) AS start",
        "end",
        "replacement",
    )


def _find_pii_mentions(texts: DataFrame) -> DataFrame:
    return _find_pattern_matches(
        texts.filter(col("text").rlike("[0-9@]")), PII_PATTERNS
    )


def _mentions_to_edits(mentions: DataFrame) -> DataFrame:
    return mentions.selectExpr(
        "row_key", "kind", "start", "end", "'[' || upper(kind) || ']' AS replacement"
    )


def _find_pattern_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each valid match's ``kind``, ``value``, ``start`` and ``end``, and its source row count (``copies``).

    Spark's regex extraction returns no offsets, so they are computed as running sums of match and gap lengths.
    """
    match_structs = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("before"),
        )
        for kind, pattern in patterns.items()
    )
    matches_by_kind = texts.select("row_key", inline(array(*match_structs))).filter(
        "size(value) > 0"
    )
    segments = matches_by_kind.selectExpr(
        "row_key", "kind", "posexplode(arrays_zip(before, value)) AS (no, piece)"
    )
    validated = (
        segments.select("*", "piece.*")
        .filter("value IS NOT NULL")
        .withColumn("valid", expr(IS_VALID))
    )

    projected = validated.select(
        "row_key",
        "kind",
        "no",
        (length("before") + length("value")).alias("advance"),
        when(col("valid"), col("value")).alias("value"),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("row_key", "kind").orderBy("no"))
        .cast("int")
    )
    with_offsets = (
        aggregate(projected, projected.columns, copies="count(*)")
        .withColumn("end", end)
        .filter("value IS NOT NULL")
    )
    return with_offsets.withColumn("start", col("end") - length("value")).drop(
        "no", "advance"
    )


def _extract_candidate_phrases(
    texts: DataFrame, first_terms: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return a superset of the n-grams of ``ngram_sizes`` whose first term's hash (``form``) is in ``first_terms``.

    Each row has ``start``, ``end``, a lower-case, space-separated ``value``, and its source row count (``copies``).
    """
    doc_terms = texts.select(
        "row_key", explode(extract_distinct_terms()).alias("term")
    ).withColumn("form", form_of("term"))
    matched_terms = skew_safe_join(
        doc_terms.drop("term"), first_terms, ["form"], "row_key"
    )
    matched_docs = materialise(
        aggregate(matched_terms, ["row_key"], forms="collect_set(form)"), "holders"
    )

    # Every segment after the first is a term plus its trailing separator.
    segments = split(
        concat(lit(" "), "text"), f"(?<!{TERM_CHARACTER})(?={TERM_CHARACTER})"
    )
    terms = regexp_extract_all("text", lit(TERM_PATTERN), 0)
    tokenised = texts.join(broadcast_if_small(matched_docs), "row_key").withColumns(
        {"pieces": segments, "terms": terms}
    )
    is_candidate = f"size(forms) > {MAX_SCANNED_FORMS} OR array_contains(forms, xxhash64(lower(term)))"
    candidates = with_columns(
        tokenised,
        places=f"array_compact(transform(terms, (term, no) -> if({is_candidate}, no, NULL)))",
    )

    def build_ngram_sql(size: int) -> str:
        length_sql = f"length(array_join(slice(pieces, no + 2, {size - 1}), '') || get(terms, no + {size - 1}))"
        return f"struct({length_sql} AS chars, lower(array_join(slice(terms, no + 1, {size}), ' ')) AS value)"

    prev_index_sql = "coalesce(get(places, turn - 1), -1)"
    offset_delta_sql = f"length(array_join(slice(pieces, {prev_index_sql} + 2, no - {prev_index_sql}), ''))"
    occurrence_sql = f"struct(no, {offset_delta_sql} AS advance, array({', '.join(map(build_ngram_sql, ngram_sizes))}) AS runs)"
    occurrences = candidates.selectExpr(
        "row_key", f"inline(transform(places, (no, turn) -> {occurrence_sql}))"
    )
    start = (
        F.sum("advance").over(Window.partitionBy("row_key").orderBy("no")) - 1
    ).cast("int")
    ngrams = (
        aggregate(occurrences, occurrences.columns, copies="count(*)")
        .withColumn("start", start)
        .select("*", inline("runs"))
    )
    return ngrams.dropna(subset="chars").selectExpr(
        "row_key", "start", "start + chars AS end", "value", "copies"
    )


def _find_protected_mentions(texts: DataFrame, protected: DataFrame) -> DataFrame:
    """Find mentions of the caller-supplied protected entities."""
    terms = (
        protected.select(extract_lowercase_terms("entity").alias("terms"))
        .filter("size(terms) > 0")
        .distinct()
    )
    entity_columns = {
        "value": array_join("terms", " "),
        "size": F.size("terms"),
        "form": form_of(col("terms")[0]),
    }
    entities = materialise(terms.withColumns(entity_columns).drop("terms"), "protected")
    ngram_sizes = [
        row["size"] for row in entities.select("size").distinct().collect()
    ] or [1]
    phrases = _extract_candidate_phrases(
        texts, entities.select("form").distinct(), ngram_sizes
    )
    return skew_safe_join(
        phrases, entities.select("value"), ["value"], "row_key"
    ).withColumn("kind", lit(LISTED_KIND))


def _find_revealing_term_spans(
    texts: DataFrame, revealing_hashes: DataFrame, hierarchy: GeneralisationHierarchy
) -> DataFrame:
    """Return every occurrence of a revealing term, with its ``disclosed`` score and ``replacement``."""
    terms = (
        _extract_candidate_phrases(texts, revealing_hashes, [1])
        .withColumnRenamed("value", "term")
        .drop("copies")
    )
    occurrences = skew_safe_join(
        terms.withColumn("form", form_of("term")), revealing_hashes, ["form"], "row_key"
    )
    occurrences = materialise(occurrences.drop("form"), "revealing_terms")

    distinct_terms = occurrences.select("term").distinct()
    ancestors = hierarchy.rungs(distinct_terms).withColumn(
        "form", form_of(lower("broader"))
    )
    safe_hashes = materialise(
        ancestors.select("form").distinct().join(revealing_hashes, "form", "anti"),
        "safe_forms",
    )
    candidates = skew_safe_join(ancestors, safe_hashes, ["form"], "term").unionByName(
        distinct_terms, allowMissingColumns=True
    )
    replacements = aggregate(
        candidates,
        ["term"],
        replacement=f"coalesce(min_by(broader, height), '{REDACTION_PLACEHOLDER}')",
    )
    spans = skew_safe_join(
        occurrences, materialise(replacements, "stand_ins"), ["term"], "row_key"
    ).drop("term")
    return spans.withColumn("kind", lit(TERM_KIND))


def _with_previous_max_end(spans: DataFrame) -> DataFrame:
    """Add ``hidden_before``, the maximum end offset of the preceding spans in the same document."""
    window = Window.partitionBy("row_key").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("hidden_before", coalesce(prev_max_end, lit(0)))


def _replace_spans(spans: Column) -> Column:
    """Replace the spans in the text. Slices a character array because each ``substring`` would scan from the start."""

    def apply_replacements(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        uncovered_spans = F.filter(
            spans, lambda span: span["end"] > span["hidden_before"]
        )
        parts = transform(
            uncovered_spans,
            lambda span: concat(
                slice_text(span["hidden_before"], span["start"]), span["replacement"]
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(spans["end"]), F.size(chars))
        )

    return transform(array(split("text", "")), apply_replacements)[0]
