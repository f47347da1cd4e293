"""Running Karp-Rabin greedy string tiling (RKR-GST) of two token sequences (Wise, 1993)."""

import heapq
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from grossup.llm.batches import sizes_to_offsets, span_hashes


class Tokens(NamedTuple):
    """Alphanumeric tokens. ``start`` and ``end`` are offsets into ``folded``, the texts' case-folded code points."""

    folded: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_no: np.ndarray
    hashes: np.ndarray

    def spelling(self, first: int, count: int) -> tuple[bytes, bytes]:
        """Return the code points and lengths of ``count`` consecutive tokens as bytes, for exact comparison."""
        start = self.start[first : first + count]
        end = self.end[first : first + count]
        code_points = self.folded[start[0] : end[-1]]
        return code_points[code_points > 0].tobytes(), (end - start).tobytes()


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def tokenise(texts: Sequence[str]) -> Tokens:
    """Tokenise the texts, ignoring case, punctuation and whitespace."""
    code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
    case_fold_table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        case_fold_table[code_point] = (
            ord(chr(code_point).upper().lower()[0]) if chr(code_point).isalnum() else 0
        )
    folded = case_fold_table[code_points]
    boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False, append=False))
    start, end = boundaries[::2], boundaries[1::2]
    tokens_per_text = np.diff(
        np.searchsorted(start, sizes_to_offsets([len(text) + 1 for text in texts]))
    )
    return Tokens(
        folded,
        start,
        end,
        np.repeat(np.arange(len(texts)), tokens_per_text),
        span_hashes(folded, start, end),
    )


def greedy_string_tiling(item: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match between unmarked tokens, down to a length of ``min_match`` tokens.

    Ties are broken by position in the item, then in the text. The search length starts at the length of the
    shorter sequence and is halved each round, so long matches need few comparisons.
    """
    item_unmarked = np.ones(len(item.start), bool)
    text_unmarked = np.ones(len(text.start), bool)
    tiles = []
    search_length = min(len(item_unmarked), len(text_unmarked))
    while search_length >= min_match and item_unmarked.any():
        heap = [
            (-length, *starts)
            for *starts, length in _find_maximal_matches(
                item, text, item_unmarked, text_unmarked, search_length
            )
        ]
        heapq.heapify(heap)
        while heap and item_unmarked.any():
            neg_length, item_start, text_start = heapq.heappop(heap)
            item_slice = slice(item_start, item_start - neg_length)
            text_slice = slice(text_start, text_start - neg_length)
            unmarked = item_unmarked[item_slice] & text_unmarked[text_slice]
            if unmarked.all():
                item_unmarked[item_slice] = text_unmarked[text_slice] = False
                tiles.append(Tile(item_start, text_start, -neg_length))
                continue
            # This match overlaps an existing tile, so requeue the unmarked runs that are still long enough.
            for run_start, run_end in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if run_end - run_start >= search_length:
                    heapq.heappush(
                        heap,
                        (
                            run_start - run_end,
                            item_start + run_start,
                            text_start + run_start,
                        ),
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _hash_unmarked_windows(
    tokens: Tokens, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    prefix_sums = sizes_to_offsets(unmarked)
    starts = np.flatnonzero(prefix_sums[width:] - prefix_sums[:-width] == width)
    return starts, span_hashes(tokens.hashes, starts, starts + width)


def _find_maximal_matches(
    item: Tokens,
    text: Tokens,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield maximal unmarked matches of at least ``search_length`` tokens, verified to rule out hash collisions."""

    def is_unmarked_match(
        item_idx: slice | np.ndarray, text_idx: slice | int
    ) -> np.ndarray:
        return (
            item_unmarked[item_idx]
            & text_unmarked[text_idx]
            & (item.hashes[item_idx] == text.hashes[text_idx])
        )

    item_starts, item_hashes = _hash_unmarked_windows(
        item, item_unmarked, search_length
    )
    text_starts, text_hashes = _hash_unmarked_windows(
        text, text_unmarked, search_length
    )
    order = np.argsort(item_hashes)
    unique_hashes, group_offsets = np.unique(item_hashes[order], return_index=True)
    starts_by_hash = dict(
        zip(unique_hashes.tolist(), np.split(item_starts[order], group_offsets[1:]))
    )

    has_match = np.isin(text_hashes, item_hashes)
    for text_start, window_hash in zip(
        text_starts[has_match].tolist(), text_hashes[has_match].tolist()
    ):
        starts = starts_by_hash[window_hash]
        for item_start in starts[
            (starts == 0)
            | (text_start == 0)
            | ~is_unmarked_match(starts - 1, text_start - 1)
        ].tolist():
            max_length = min(
                len(item_unmarked) - item_start, len(text_unmarked) - text_start
            )
            length = int(
                np.append(
                    is_unmarked_match(
                        slice(item_start, item_start + max_length),
                        slice(text_start, text_start + max_length),
                    ),
                    0,
                ).argmin()
            )
            if length >= search_length and item.spelling(
                item_start, length
            ) == text.spelling(text_start, length):
                yield Tile(item_start, text_start, length)
