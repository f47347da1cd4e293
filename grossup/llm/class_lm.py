"""A class-based bigram language model (Brown et al., 1992).

P(word | previous) = P(class | previous class) * P(word | class). Texts are split on ASCII whitespace, A-Z is
lowercased, and an end-of-text token is appended, which also serves as the context of a text's first word.

Every word has a class and an exact count. Words above a count floor are clustered individually. The rest have
too few neighbours for that and are clustered in suffix buckets, which also assigns a class to out-of-vocabulary
words. Each individually clustered word or suffix bucket is called a *unit*.
"""

from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from grossup.llm.batches import (
    WordBatch,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    split_words,
    with_arrow_columns,
)
from grossup.llm.count_blocks import pack, sum_in_blocks, unpack
from grossup.llm.documents import attach, select_keyed_texts, text_or_empty
from grossup.llm.exchange import UNIT_BITS, exchange_clusters
from grossup.llm.hot_keys import skew_safe_join
from grossup.operators.frames import aggregate
from grossup.operators.ranking import rank_within_groups
from grossup.sources.scratch import materialise, releasing_scratch
from grossup.sources.sizes import broadcast_if_small

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

SUFFIX_CHARS = 3
SUFFIX_BUCKETS = 1024

# The number of bigram blocks scales with the corpus, which keeps block size bounded.
TOKENS_PER_BLOCK = 500_000

# Longer or less frequent words are excluded from the broadcast lexicon, since few batches would contain them.
MAX_LEXICON_WORD_BYTES = 64
MIN_LEXICON_FREQUENCY = 5e-7
RARE_TEXTS_PER_BATCH = 8

# Logarithms from different tasks are summed in fixed point, so the result does not depend on summation order.
FIXED_POINT_SCALE = 2**34


class Lexicon(NamedTuple):
    """Frequent ``words`` broadcast to tasks, with their ``counts`` and dedicated ``units`` (null if none)."""

    words: pa.Array
    counts: np.ndarray
    units: pa.Array

    def locate(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's unit and count. Missing words get their suffix bucket and 0, pending a later join."""
        indices = pc.index_in(vocabulary, self.words)
        counts = np.append(self.counts, 0)[
            indices.fill_null(len(self.words)).to_numpy()
        ]
        return _resolve_unit_ids(vocabulary, self.units.take(indices)), counts


@dataclass(frozen=True)
class ClassModel:
    # Every training ``word`` with its count ``n`` and dedicated ``unit``, if any; the total and distinct token
    # counts; and the frequent words to broadcast.
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon

    # The class of each unit, P(class | previous class), and the denominator of each class's emission probabilities.
    class_of: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray

    # Exchange passes run, the per-token log-likelihood gain still available, and whether it is within tolerance.
    passes: int
    remaining_gain: float
    converged: bool

    @releasing_scratch
    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, the log10 probability ``score`` and ``perplexity``.

        ``base_score`` is a baseline: the log10 probability under an add-one smoothed unigram model. A null or
        empty text is scored as a single end-of-text token, and long texts are not truncated. Duplicate rows and
        null ids are scored like any other row. Empty input gives empty output. Other columns are preserved
        unless they share an output column's name.
        """
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
            tuple(self.lexicon)
        )
        class_of = self.class_of
        class_terms = np.log10(self.transitions / self.class_mass)

        def score_lexicon_words(texts: pa.Array) -> tuple:
            tokens = _tokenise_batch(texts)
            unit, count = Lexicon(*broadcast_lexicon.value).locate(tokens.vocabulary)
            is_missing = (count == 0)[tokens.code]
            keys = (tokens.text_no << 32 | tokens.code)[is_missing]
            pairs, pair_index, pair_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            text_no, code = np.divmod(pairs, 1 << 32)
            is_recurring = np.bincount(code)[code] > RARE_TEXTS_PER_BATCH

            # A slot packs a token's provisional class and, for a word missing from the lexicon, its 1-based index
            # among the text's distinct missing words.
            word_no = np.arange(len(pairs)) - np.searchsorted(text_no, text_no) + 1
            slots = class_of[unit][tokens.code].astype(np.int64)
            slots[is_missing] += word_no[pair_index] * len(class_terms)

            def build_word_lists(mask: np.ndarray) -> pa.Array:
                columns = [
                    tokens.vocabulary.take(code[mask]),
                    pa.array(pair_counts[mask]),
                    pa.array(word_no[mask]),
                ]
                per_text = np.bincount(text_no[mask], minlength=len(texts))
                return to_list_array(
                    pa.StructArray.from_arrays(columns, ["word", "uses", "word_no"]),
                    per_text,
                )

            return (
                tokens.per_text,
                np.bincount(tokens.text_no[~is_missing], minlength=len(texts)),
                list(
                    map(pack, np.split(slots, sizes_to_offsets(tokens.per_text)[1:-1]))
                ),
                np.bincount(tokens.text_no, np.log10(count + 1)[tokens.code]),
                build_word_lists(~is_recurring),
                build_word_lists(is_recurring),
            )

        def score_classes(packed_slots: pa.Array, own_units: pa.Array) -> tuple:
            sums = []
            for slots, units in zip(packed_slots.to_pylist(), own_units):
                word_no, classes = np.divmod(unpack(slots), len(class_terms))
                if units.is_valid and len(units):
                    overrides = np.full(word_no.max() + 1, -1)
                    overrides[units.values.field("word_no").to_numpy()] = class_of[
                        units.values.field("unit").to_numpy()
                    ]
                    classes = np.where(
                        overrides[word_no] < 0, classes, overrides[word_no]
                    )
                sums.append(class_terms[np.roll(classes, 1), classes].sum())
            return (sums,)

        word_list_type = "array<struct<word:string,uses:int,word_no:int>>"
        schema = f"""n_tokens long, n_listed long, slots binary, word_terms double,
                     rare {word_list_type}, recurring {word_list_type}"""
        lexicon_scores = with_arrow_columns(
            select_keyed_texts(docs), score_lexicon_words, schema, "text"
        ).drop("text")
        # Materialising makes the row ids stable, and they are much cheaper to shuffle than the row keys.
        partial_scores = materialise(
            lexicon_scores.withColumn("row_no", monotonically_increasing_id()),
            "listed_scores",
        )

        # Join in counts and units for the remaining words. Only words found in many texts of a batch can be hot keys.
        rare, recurring = (
            partial_scores.select("row_no", inline(column))
            for column in ("rare", "recurring")
        )
        salted = skew_safe_join(recurring, self.vocabulary, ["word"], "row_no")
        matched = rare.join(broadcast_if_small(self.vocabulary), "word").unionByName(
            salted
        )
        joined_terms = f"sum(uses * bigint(rint(log10(n + 1) * {FIXED_POINT_SCALE}))) / {FIXED_POINT_SCALE}"
        own_units = (
            "collect_list(struct(word_no, unit)) FILTER (WHERE unit IS NOT NULL)"
        )
        joined = aggregate(
            matched,
            ["row_no"],
            n_joined="sum(uses)",
            joined_terms=joined_terms,
            own_units=own_units,
        )
        combined = partial_scores.drop("rare", "recurring").join(
            joined, "row_no", "left"
        )
        sums = with_arrow_columns(
            combined, score_classes, "class_terms double", "slots", "own_units"
        ).selectExpr(
            "row_key",
            "n_tokens",
            "class_terms",
            "n_listed + coalesce(n_joined, 0) AS n_known",
            "word_terms + coalesce(joined_terms, 0) AS word_terms",
        )

        def build_output_columns(result: Column) -> dict[str, Column]:
            score = result["word_terms"] + result["class_terms"]
            unigram_mass = log10(lit(self.tokens + self.distinct_tokens + 1))
            return {
                "n_tokens": result["n_tokens"],
                "n_known": result["n_known"],
                "base_score": result["word_terms"] - result["n_tokens"] * unigram_mass,
                "score": score,
                "perplexity": F.pow(10.0, -score / result["n_tokens"]),
            }

        return attach(docs, sums.dropDuplicates(["row_key"]), build_output_columns)


def fit_class_model(
    docs: DataFrame,
    classes: int = 32,
    passes: int | None = None,
    listed_words: int = 200_000,
    count_floor: int | None = None,
    tolerance: float = 0.02,
) -> ClassModel:
    """Count all words in ``docs`` and cluster them into ``classes`` with the exchange algorithm.

    Clustering stops when the combined gain of every word's best move is at most ``tolerance`` nats per token
    (roughly that fraction of the perplexity), or after ``passes`` if given. The model reports if it ``converged``.
    Words that occur more than ``count_floor`` times are clustered individually. The floor defaults to the number
    of classes, and 0 includes every word.
    Counts and units are broadcast for at most ``listed_words`` words and joined for the rest, with the same result.
    Emissions use add-one smoothing, reserving mass in each class for an unknown word. Transitions use
    Witten-Bell interpolation with the class unigram probabilities.

    Duplicate rows are all counted, and a null text is treated as empty. Frequency ties are broken
    lexicographically. A model fitted on no documents gives each token the probability of one class.
    """
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = _build_vocabulary(
        texts, classes if count_floor is None else count_floor
    )
    lexicon = _build_lexicon(vocabulary, listed_words)
    n_tokens, n_word_units = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(unit)"
    ).first()
    blocks = max(
        n_tokens // TOKENS_PER_BLOCK, docs.sparkSession.sparkContext.defaultParallelism
    )
    bigrams = _count_bigrams(texts, vocabulary, lexicon, blocks)
    clustering = exchange_clusters(
        bigrams, SUFFIX_BUCKETS + n_word_units, classes, blocks, tolerance, passes
    )
    class_of = clustering.class_of
    class_bigrams = clustering.counts

    def count_words_per_class(words: pa.Array, own_units: pa.Array) -> tuple:
        return np.unique(
            class_of[_resolve_unit_ids(words, own_units)], return_counts=True
        )

    partial_counts = map_batches(
        vocabulary.select("word", "unit"), count_words_per_class, "class long, n long"
    )
    class_words = np.zeros(classes, np.int64)
    for class_id, size in aggregate(partial_counts, ["class"], n="sum(n)").collect():
        class_words[class_id] = size

    class_tokens = class_bigrams.sum(axis=0)
    priors = (class_tokens + 1) / (class_tokens.sum() + classes)
    n_successors = np.maximum((class_bigrams > 0).sum(axis=1, keepdims=True), 1)
    return ClassModel(
        vocabulary=vocabulary,
        tokens=int(class_tokens.sum()),
        distinct_tokens=int(class_words.sum()),
        lexicon=lexicon,
        class_of=class_of,
        transitions=(class_bigrams + n_successors * priors)
        / (class_bigrams.sum(axis=1, keepdims=True) + n_successors),
        class_mass=class_tokens + class_words + 1,
        passes=clustering.passes,
        remaining_gain=float(clustering.remaining_gain),
        converged=bool(clustering.converged),
    )


def _tokenise_batch(texts: pa.Array) -> WordBatch:
    """Tokenise a batch, appending ``END`` to each text so that rolling by one gives every token its context."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    code = np.insert(words.code, np.cumsum(words.per_text), len(words.vocabulary))
    return WordBatch(
        vocabulary,
        code,
        np.repeat(np.arange(len(texts)), words.per_text + 1),
        words.per_text + 1,
    )


def _resolve_unit_ids(words: pa.Array, own_units: pa.Array) -> np.ndarray:
    """Return each word's dedicated unit, falling back to its suffix bucket where that is null."""
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
    hashes = np.fromiter(
        (crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()), np.int64
    )
    return pc.coalesce(
        own_units, pa.array(hashes % SUFFIX_BUCKETS).take(suffixes.indices)
    ).to_numpy()


@releasing_scratch
def _build_vocabulary(texts: DataFrame, floor: int) -> DataFrame:
    """Return each ``word`` with its count ``n``. Words above ``floor`` get a ``unit`` id, most frequent first."""

    def count_words(batch: pa.Array) -> tuple:
        tokens = _tokenise_batch(batch)
        return tokens.vocabulary, np.bincount(tokens.code)

    counts = aggregate(
        map_batches(texts, count_words, "word string, n long"), ["word"], n="sum(n)"
    )
    counts = materialise(counts, "word_counts")
    ranked = rank_within_groups(
        counts.filter(col("n") > floor), [], [desc("n"), "word"]
    )
    frequent = ranked.selectExpr(
        "word", "n", f"value_rank + {SUFFIX_BUCKETS - 1} AS unit"
    )
    return materialise(
        frequent.unionByName(
            counts.filter(col("n") <= floor), allowMissingColumns=True
        ),
        "vocabulary",
    )


@releasing_scratch
def _count_bigrams(
    texts: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, blocks: int
) -> DataFrame:
    """Count every bigram of units and return the counts as compressed blocks."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def encode_batch(batch: pa.Array) -> tuple:
        tokens = _tokenise_batch(batch)
        unit, count = Lexicon(*broadcast_lexicon.value).locate(tokens.vocabulary)
        code = np.flatnonzero(count == 0)
        missing_words = pa.StructArray.from_arrays(
            [tokens.vocabulary.take(code), pa.array(code)], ["word", "code"]
        )
        return (
            [pack(tokens.code)],
            [pack(unit)],
            to_list_array(missing_words, [len(code)]),
        )

    def count_pairs(codes: bytes, units: bytes, own_units: list[int] | None) -> tuple:
        unit = unpack(units)
        code, own_unit = np.divmod(np.array(own_units or [], np.int64), 1 << UNIT_BITS)
        unit[code] = own_unit
        sequence = unit[unpack(codes)]
        return np.unique(
            np.roll(sequence, 1) << UNIT_BITS | sequence, return_counts=True
        )

    encoded = map_batches(
        texts,
        encode_batch,
        "codes binary, units binary, unlisted array<struct<word:string,code:long>>",
    )
    batches = materialise(
        encoded.withColumn("batch", monotonically_increasing_id()), "batches"
    )
    # Words missing from the lexicon are deduplicated per batch, so this join has no hot keys.
    frequent = materialise(vocabulary.select("word", "unit").dropna(), "own_units")
    matched = batches.select("batch", inline("unlisted")).join(
        broadcast_if_small(frequent), "word"
    )
    matched = aggregate(
        matched,
        ["batch"],
        own_units=f"collect_list(shiftleft(code, {UNIT_BITS}) + unit)",
    )
    combined = batches.join(matched, "batch", "left").select(
        "codes", "units", "own_units"
    )
    return materialise(sum_in_blocks(combined, count_pairs, blocks), "bigrams")


def _build_lexicon(vocabulary: DataFrame, max_words: int) -> Lexicon:
    """Collect the words worth broadcasting, using the lowest count threshold that keeps at most ``max_words``."""
    short_words = vocabulary.filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
    # Counts that sum to N have fewer than sqrt(2N) distinct values, so this single-partition window is small.
    cumulative_words = F.sum("words").over(
        Window.partitionBy(lit(0)).orderBy(desc("n"))
    )
    histogram = aggregate(short_words, ["n"], words="count(*)").withColumn(
        "as_frequent", cumulative_words
    )
    floor_exprs = f"max(if(as_frequent > {max_words}, n, 0)), bigint(sum(n * words) * {MIN_LEXICON_FREQUENCY}), 0"
    floor = histogram.selectExpr(f"greatest({floor_exprs})").first()[0]
    table = (
        short_words.filter(col("n") > floor)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return Lexicon(
        table["word"].combine_chunks(),
        table["n"].to_numpy(),
        table["unit"].combine_chunks(),
    )
