"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts with one state that accepts any
sequence of base symbols. Each merge ``left + right`` then adds a transition for the merged token alongside every
path ``left, right``, and a copy of the state after ``left`` without its transition for ``right``.

All transitions on a token lead to the same state, so the table stores one target per token and the blocked tokens
(those with no transition) per state. A merged token is blocked wherever its left part was at merge time. Columns
are ordered so that a token is adjacent to its descendants, which lets each merge block one contiguous range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

START_STATE = 0


class Automaton(NamedTuple):
    # Token ids by label, for word-internal and word-final tokens.
    inner: dict[str, int]
    final: dict[str, int]
    longest_label: int

    # Indexed by token id: the transition table column and the target state.
    column: list[int]
    target: list[int]

    # Keyed by state: the sorted start and end bounds of the blocked column ranges.
    closed: dict[int, array]

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or ``None`` if there is no transition."""
        return (
            None
            if bisect_right(self.closed[state], self.column[token]) & 1
            else self.target[token]
        )

    def encode(self, word: str) -> list[int]:
        """Return the token ids of the unique accepted path that spells ``word``.

        Uses longest-match-first search with backtracking. Every prefix also has a unique accepted path,
        so no position is reached twice and the running time is linear in the word length.
        """
        inner = self.inner
        final = self.final
        length = len(word)
        path: list[tuple[int, int, int]] = []
        start = 0
        state = START_STATE
        end = min(length, self.longest_label)
        while start < length:
            token = (final if end == length else inner).get(word[start:end])
            if (
                token is not None
                and (next_state := self.step(state, token)) is not None
            ):
                path.append((token, start, state))
                start = end
                state = next_state
                end = min(length, end + self.longest_label)
                continue
            end -= 1
            while end == start:
                _, start, state = path.pop()
                end -= 1
        return [token for token, _, _ in path]


def compile_merges(
    vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]], word_end: str
) -> Automaton:
    """Build the DFA by applying ``merges`` in order. Each merge must create a new token from existing tokens."""
    rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merges
    ]
    merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
    if len(merge_ranks) < len(rules) or any(
        merge_ranks.get(part, -1) >= rank
        for rank, rule in enumerate(rules)
        for part in rule[:2]
    ):
        raise ValueError("the merges make a token twice, or use one before making it")

    vocab_size = max(vocabulary.values()) + 1
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(rules):
        subtree_size[left] += subtree_size[merged]

    # A token and its descendants that have not been created yet occupy the columns in [column, column_end).
    column = [0] * vocab_size
    column_end = [0] * vocab_size
    target = [START_STATE] * vocab_size
    reachable = set(vocabulary.values()) - merge_ranks.keys()
    next_column = 0
    for symbol in sorted(reachable):
        column[symbol], next_column = next_column, next_column + subtree_size[symbol]
        column_end[symbol] = next_column

    blocked = {START_STATE: array("I")}
    ref_counts = Counter(target)
    for state, (left, right, merged) in enumerate(rules, START_STATE + 1):
        right_range = column[right], column_end[right]
        column[merged], column_end[merged] = (
            column_end[left] - subtree_size[merged],
            column_end[left],
        )
        column_end[left] = column[merged]
        blocked_after_left = blocked[target[left]]
        if (
            left in reachable
            and right in reachable
            and not bisect_right(blocked_after_left, column[right]) & 1
        ):
            reachable.add(merged)
            blocked[state] = _add_range(blocked_after_left, *right_range)
            old_target, target[merged], target[left] = (
                target[left],
                target[right],
                state,
            )
            ref_counts.update([target[merged], state])
            ref_counts[old_target] -= 1
            if not ref_counts[old_target]:
                del blocked[old_target]

    token_ids = {
        label: token for label, token in vocabulary.items() if token in reachable
    }
    inner = {
        label: token
        for label, token in token_ids.items()
        if not label.endswith(word_end)
    }
    final = {
        label.removesuffix(word_end): token
        for label, token in token_ids.items()
        if label.endswith(word_end)
    }
    return Automaton(
        inner, final, max(map(len, [*inner, *final])), column, target, blocked
    )


def _add_range(bounds: array, start: int, end: int) -> array:
    """Return the union of the sorted ranges in ``bounds`` and ``[start, end)``."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return bounds[:lo] + array("I", new_bounds) + bounds[hi:]
