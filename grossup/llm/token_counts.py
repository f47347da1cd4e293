"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each text is split into leaves at pre-token boundaries, so BPE encodes each leaf independently. Two segment trees
store the character and token sums of the leaves, each as an array in which node ``n`` has children ``2n``
and ``2n + 1``. The trees are ordinary columns, so an index can be persisted and edited any number of times.
"""

from base64 import b64decode
from functools import cached_property
from itertools import accumulate, pairwise

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grossup.llm.batches import with_arrow_columns
from grossup.llm.documents import attach, unique_column_name, text_or_empty
from grossup.llm.vocabularies import read_vocabulary
from grossup.operators.frames import aggregate

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE vocabularies. Whitespace is matched in blocks, which gives the same
# result as the standard pattern, because matching per character overflows the regex stack on very long runs.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{200})*\s{1,200}(?!\S)|\s"""

# Character pairs that always have a pre-token boundary between them, regardless of the surrounding text.
SAFE_SPLIT_PATTERN = regex.compile(r"\S[ \t\r\n]|\p{L}\p{P}")

TREES_SCHEMA = "char_sums array<int>, token_sums array<int>, n_tokens long"


class TokenCounter:
    """Counts tokens using a ``tiktoken`` rank file. Special tokens are encoded as ordinary text."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, leaf_chars: int = 256
    ):
        lines = map(str.split, read_vocabulary(path, DEFAULT_FILE).splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._leaves = _LeafEncoder(
            spark.sparkContext.broadcast(ranks), max(leaf_chars, 1)
        )

    def index(self, docs: DataFrame) -> DataFrame:
        """Add the segment trees ``char_sums`` and ``token_sums``, and the total token count ``n_tokens``.

        Null or empty text has zero tokens. Rows are indexed independently of their ids, so duplicate rows get the
        same result. Empty input gives empty output. Other columns are preserved unless they share an output's name.
        """
        encoder = self._leaves

        def build_trees(texts: pa.Array) -> tuple:
            split_texts = (encoder.cut(text) for text in texts.to_pylist())
            trees = [
                SegmentTree.over(parts, encoder.count(parts)) for parts in split_texts
            ]
            return tuple(zip(*(tree.columns() for tree in trees)))

        return with_arrow_columns(docs, build_trees, TREES_SCHEMA, text_or_empty())

    def apply_edits(self, indexed_df: DataFrame, edits: DataFrame) -> DataFrame:
        """Update ``text``, the trees and ``n_tokens``; add ``n_edits``, ``token_change`` and ``reencoded_chars``.

        An edit (``doc_id``, ``start``, ``end``, ``replacement``) replaces a code point range of the indexed text.
        Out-of-range positions are clamped, an end before the start is an insertion, and a null replacement is a
        deletion. Edits are sorted by start, end and replacement, and each is truncated at the start of the next.
        Edits are deduplicated, and those with a null id or position, or no matching document, are ignored.
        Every row with a matching id is edited. Null text is treated as empty when edited and otherwise stays null.
        """
        encoder = self._leaves

        def edit_document(
            text: str | None,
            char_sums: list[int],
            token_sums: list[int],
            doc_edits: list[dict] | None,
        ) -> tuple:
            if not doc_edits:
                return text, char_sums, token_sums, token_sums[1], 0, 0, 0
            tree = SegmentTree.restored(text or "", char_sums, token_sums)
            tokens_before = token_sums[1]
            limit = char_sums[1]
            reencoded_chars = 0
            # Apply edits in reverse order so that the offsets of earlier edits stay valid.
            for edit in reversed(doc_edits):
                start = min(max(edit["start"], 0), limit)
                end = min(max(edit["end"], start), limit)
                limit = start
                reencoded_chars += tree.replace(
                    start, end, edit["replacement"] or "", encoder
                )
            return (
                "".join(tree.parts),
                *tree.columns(),
                len(doc_edits),
                tree.token_sums[1] - tokens_before,
                reencoded_chars,
            )

        def edit_batch(*columns: pa.Array) -> tuple:
            return tuple(
                zip(*map(edit_document, *(column.to_pylist() for column in columns)))
            )

        valid_edits = edits.dropna(subset=["doc_id", "start", "end"])
        keyed_edits = valid_edits.selectExpr(
            "doc_id AS row_key", "struct(start, end, replacement) AS edit"
        )
        edits_col = unique_column_name(indexed_df, "pending")
        edits_by_doc = aggregate(
            keyed_edits, ["row_key"], edits="sort_array(collect_set(edit))"
        )
        joined_df = attach(
            indexed_df,
            edits_by_doc,
            lambda matched: {edits_col: matched["edits"]},
            col("doc_id"),
        )
        schema = f"text string, {TREES_SCHEMA}, n_edits long, token_change long, reencoded_chars long"
        return with_arrow_columns(
            joined_df, edit_batch, schema, "text", "char_sums", "token_sums", edits_col
        ).drop(edits_col)


class _LeafEncoder:
    """Splits text into leaves and counts their tokens."""

    def __init__(self, ranks: Broadcast, leaf_chars: int):
        self.ranks = ranks
        self.leaf_chars = leaf_chars

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )

    def cut(self, text: str) -> list[str]:
        """Split text into leaves of at least ``leaf_chars`` characters, so a leaf only splits at twice that size."""
        offsets = [0]
        while match := SAFE_SPLIT_PATTERN.search(
            text,
            offsets[-1] + self.leaf_chars - 1,
            max(len(text) - self.leaf_chars + 1, 0),
        ):
            offsets.append(match.start() + 1)
        return [text[start:end] for start, end in pairwise([*offsets, len(text)])]

    def count(self, parts: list[str]) -> list[int]:
        return [len(self.encoding.encode_ordinary(part)) for part in parts]


class SegmentTree:
    """Character and token sums over one document's leaves, ``parts``. Padding leaves are empty strings."""

    def __init__(self, parts: list[str], char_sums: list[int], token_sums: list[int]):
        self.parts = parts
        self.char_sums = char_sums
        self.token_sums = token_sums

    @classmethod
    def over(cls, parts: list[str], token_counts: list[int]) -> "SegmentTree":
        width = 1 << (len(parts) - 1).bit_length()
        padding = width - len(parts)

        def build_sums(values: list[int]) -> list[int]:
            nodes = [0] * width + values + [0] * padding
            for node in range(width - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(
            parts + [""] * padding,
            build_sums([len(part) for part in parts]),
            build_sums(token_counts),
        )

    @classmethod
    def restored(
        cls, text: str, char_sums: list[int], token_sums: list[int]
    ) -> "SegmentTree":
        offsets = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        return cls(
            [text[start:end] for start, end in pairwise(offsets)], char_sums, token_sums
        )

    def columns(self) -> tuple[list[int], list[int], int]:
        return self.char_sums, self.token_sums, self.token_sums[1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text's bounds."""
        position = max(min(position, self.char_sums[1] - 1), 0)
        node, start = 1, 0
        while node < len(self.parts):
            node *= 2
            if position >= start + self.char_sums[node]:
                node, start = node + 1, start + self.char_sums[node]
        return node - len(self.parts), start

    def replace(
        self, start: int, end: int, replacement: str, encoder: _LeafEncoder
    ) -> int:
        """Apply one edit and return the number of re-encoded characters.

        The re-encoded region includes one unchanged character on each side, so its boundaries remain safe split points.
        """
        (first, offset), (last, _) = self.leaf_at(start - 1), self.leaf_at(end)
        old_region = "".join(self.parts[first : last + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )
        parts = encoder.cut(new_region)
        parts += [""] * (last + 1 - first - len(parts))
        token_counts = encoder.count(parts)
        if len(parts) == last + 1 - first:
            for leaf, part, count in zip(range(first, last + 1), parts, token_counts):
                self._set(leaf, part, count)
        else:
            self._splice(first, last, parts, token_counts)
        return len(new_region)

    def _set(self, leaf: int, part: str, token_count: int) -> None:
        node = leaf + len(self.parts)
        char_delta = len(part) - self.char_sums[node]
        token_delta = token_count - self.token_sums[node]
        self.parts[leaf] = part
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def _splice(
        self, first: int, last: int, parts: list[str], token_counts: list[int]
    ) -> None:
        """Rebuild the tree to fit more leaves. Existing token counts are reused and only the sums are recomputed."""
        leaves = list(zip(self.parts, self.token_sums[len(self.parts) :]))
        leaves[first : last + 1] = zip(parts, token_counts)
        rebuilt = self.over(
            [part for part, _ in leaves if part],
            [count for part, count in leaves if part],
        )
        self.parts, self.char_sums, self.token_sums = (
            rebuilt.parts,
            rebuilt.char_sums,
            rebuilt.token_sums,
        )
