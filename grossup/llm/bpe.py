"""BPE encoding and decoding of documents using a tokenization automaton."""

import json
import re
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from grossup.errors import SettingsError
from grossup.llm.automaton import Automaton, compile_merges
from grossup.llm.batches import (
    WordBatch,
    to_list_array,
    sizes_to_offsets,
    split_words,
    with_arrow_columns,
)
from grossup.llm.documents import text_or_empty
from grossup.llm.lockstep import EncoderTables, build_encoder_tables
from grossup.llm.vocabularies import read_vocabulary

DEFAULT_FILE = "word_bpe_49k.json"
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Code points below the combining marks (U+0300) are already NFC and are classified the same in every Unicode version.
# The exceptions are two extra whitespace characters and U+0130, whose lowercase form is two characters.
SPECIAL_CHARACTER_PATTERN = r"[^\x00-\x{2FF}]|[\x{85}\x{A0}\x{130}]"

# Longer words are encoded individually, as they would keep the vectorised loop running after the other words finish.
MAX_VECTORISED_WORD_BYTES = 256

# Byte-level vocabularies map each byte that is not a visible Latin-1 character to a code point starting at U+0100.
NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_SYMBOL = {byte: 0x100 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)}
SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}


class WordBpeTokenizer:
    """Lowercase byte-level BPE with end-of-word suffixes, compiled once from a ``tokenizers`` file and broadcast.

    Encoding and decoding are row-wise and need no shuffle. Document ids are ignored, duplicate rows get the same
    result, and empty input gives empty output. Other columns are preserved unless they share an output column's name.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        spec = json.loads(read_vocabulary(path, DEFAULT_FILE))
        model = spec["model"]
        if not _is_supported(spec):
            raise SettingsError(
                "the tokenizer is not a plain lower-case, byte-level BPE with word ends"
            )

        automaton = compile_merges(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        tables = build_encoder_tables(
            automaton, lambda label: label.translate(SYMBOL_TO_BYTE).encode("latin-1")
        )
        broadcast = spark.sparkContext.broadcast
        self._encoder = _Encoder(
            broadcast(tuple(automaton)), broadcast(tuple(tables)), spec
        )

        id_to_label = {token_id: label for label, token_id in model["vocab"].items()}
        id_to_label |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._labels = broadcast(
            pa.array(map(id_to_label.get, range(max(id_to_label) + 1)))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, empty if it is null or blank. No special tokens are added."""
        return with_arrow_columns(
            docs, self._encoder, "token_ids array<int>", text_or_empty()
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the vocabulary labels of ``token_ids`` joined by spaces.

        This matches a tokenizer with no decoder configured, so end-of-word suffixes are kept. Null and unknown
        ids are skipped, and a null list decodes to an empty string.
        """
        return with_arrow_columns(
            encoded_df,
            partial(_emit_labels, self._labels),
            "decoded string",
            "token_ids",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode``, using one Python process per task instead of two."""
        encoder, labels = self._encoder, self._labels

        def encode_and_decode(texts: pa.Array) -> tuple:
            (ids,) = encoder(texts)
            return ids, *_emit_labels(labels, ids)

        return with_arrow_columns(
            docs,
            encode_and_decode,
            "token_ids array<int>, decoded string",
            text_or_empty(),
        )


def _emit_labels(labels: Broadcast, lists: pa.Array) -> tuple:
    ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels.value)))
    tokens = labels.value.take(pc.if_else(in_range, ids, None))
    row_indices = pc.list_parent_indices(lists).filter(tokens.is_valid()).to_numpy()
    return (
        pc.binary_join(
            to_list_array(
                tokens.drop_null(), np.bincount(row_indices, minlength=len(lists))
            ),
            " ",
        ),
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token["normalized"] or token["single_word"] for token in spec["added_tokens"]
    ]
    return (
        bool(model.get("end_of_word_suffix"))
        and (spec["normalizer"] or {}).get("normalizers") == NORMALISERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": WORD_PATTERN}
        # Special tokens must contain both a bracket and a letter so that they cannot collide with a word.
        and all(
            re.fullmatch(r"[<\[]\S*[A-Za-z]\S*", token["content"])
            for token in spec["added_tokens"]
        )
        and not any(unsupported_options)
    )


class _Encoder:
    """Encodes texts in *chunks* split on ASCII whitespace, a boundary that no tokenization step crosses.

    Within a batch, each distinct chunk is pre-tokenized once and each distinct word is encoded once. No results
    are cached between batches.
    """

    def __init__(self, automaton: Broadcast, tables: Broadcast, spec: dict):
        self.automaton, self.tables = automaton, tables
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_patterns = [
            re.escape(content)
            for content in sorted(self.special, key=len, reverse=True)
        ]
        self.splitter_spec = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "pre_tokenizer": spec["pre_tokenizer"]["pretokenizers"][0],
        }

    @cached_property
    def splitter(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self.splitter_spec))

    def __call__(self, texts: pa.Array) -> tuple:
        chunks = split_words(texts.cast(pa.string()))
        words = split_words(self.pre_split(chunks.vocabulary))
        return (
            _concat_lists_per_text(
                _concat_lists_per_text(self.encode_words(words.vocabulary), words),
                chunks,
            ),
        )

    def pre_split(self, chunks: pa.Array) -> pa.Array:
        """Normalise each chunk and separate its words and special tokens with spaces."""
        needs_fallback = pc.match_substring_regex(
            chunks, "|".join([SPECIAL_CHARACTER_PATTERN, *self.special_patterns])
        )
        fallback_splits = pa.array(
            map(self.pre_split_unusual, chunks.filter(needs_fallback).to_pylist()),
            chunks.type,
        )
        regex_splits = pc.replace_substring_regex(
            pc.utf8_lower(chunks), WORD_PATTERN, r" \0"
        )
        return pc.replace_with_mask(regex_splits, needs_fallback, fallback_splits)

    def pre_split_unusual(self, chunk: str) -> str:
        """Pre-tokenize one chunk with ``tokenizers``, whose own Unicode tables are needed for non-Latin text."""
        words = []
        for part in re.split(f"({'|'.join(self.special_patterns) or '(?!)'})", chunk):
            if part in self.special:
                words.append(part)
            else:
                normalised = self.splitter.normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(
                        normalised
                    )
                ]
        return " ".join(words)

    def encode_words(self, words: pa.Array) -> pa.Array:
        is_special = pc.is_in(words, pa.array(list(self.special), words.type)).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = is_special | (
            pc.binary_length(words).to_numpy() > MAX_VECTORISED_WORD_BYTES
        )
        vectorised_ids = EncoderTables(*self.tables.value).encode(
            words.filter(~needs_fallback)
        )
        fallback_ids = pa.array(
            map(self.encode_alone, words.filter(needs_fallback).to_pylist()),
            vectorised_ids.type,
        )
        order = (
            np.where(
                needs_fallback,
                len(vectorised_ids) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays([vectorised_ids, fallback_ids]).take(order)

    def encode_alone(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return Automaton(*self.automaton.value).encode(
            word.encode().decode("latin-1").translate(BYTE_TO_SYMBOL)
        )


def _concat_lists_per_text(lists: pa.Array, batch: WordBatch) -> pa.Array:
    """For each text in ``batch``, concatenate the ``lists`` of its words in order."""
    ordered_lists = lists.take(batch.code)
    return pa.ListArray.from_arrays(
        ordered_lists.offsets.take(sizes_to_offsets(batch.per_text)),
        ordered_lists.values,
    )
