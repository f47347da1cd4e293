"""A tokenization automaton stored as flat lookup tables, for vectorised encoding of a batch of words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grossup.llm.automaton import START_STATE, Automaton
from grossup.llm.batches import to_list_array, sizes_to_offsets

NO_TOKEN = -1
ROOT_NODE = 0

# The trie's transition table is sparse, so it is stored in pages of 2**PAGE_BITS entries. Empty pages map to page 0.
PAGE_BITS = 4
PAGE_OFFSET_MASK = (1 << PAGE_BITS) - 1


class EncoderTables(NamedTuple):
    # Byte trie of the token labels: the offset of each page of the (node, byte) table, and the child nodes they hold.
    pages: np.ndarray
    children: np.ndarray

    # Indexed by node: the longest token matched on the path to it, when the word continues and when it ends there.
    within_word: np.ndarray
    ending_word: np.ndarray

    # Indexed by token: its byte length, its longest proper prefix token, its column and its target state's row offset.
    length: np.ndarray
    shorter: np.ndarray
    column: np.ndarray
    target_row: np.ndarray

    # Start and end bounds of the column ranges that have no transition, in row-major order.
    closed: np.ndarray

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of non-empty ``words``, with the same result as calling ``Automaton.encode`` on each."""
        word_bytes = np.frombuffer(
            pc.binary_join(to_list_array(words, [len(words)]), "")[0].as_buffer(),
            np.uint8,
        )
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())

        # Indexed by byte on each word's current path: the token ending there, and the preceding state's row offset.
        path_tokens = np.full(len(word_bytes), NO_TOKEN, np.int32)
        state_row = np.zeros(len(word_bytes), self.closed.dtype)
        pos, word_end = offsets[:-1].copy(), offsets[1:]
        token = self._longest(word_bytes, pos, word_end)
        while len(pos):
            no_transition = (
                np.searchsorted(
                    self.closed, state_row[pos] + self.column[token], side="right"
                )
                & 1
            ).astype(bool)
            advancing = np.flatnonzero(~no_transition)
            blocked = np.flatnonzero(no_transition)

            next_pos = pos[advancing] = pos[advancing] + self.length[token[advancing]]
            path_tokens[next_pos - 1] = token[advancing]
            advancing = advancing[next_pos < word_end[advancing]]
            state_row[pos[advancing]] = self.target_row[token[advancing]]
            token[advancing] = self._longest(
                word_bytes, pos[advancing], word_end[advancing]
            )

            token[blocked] = self.shorter[token[blocked]]
            while len(blocked := blocked[token[blocked] == NO_TOKEN]):
                last_byte = pos[blocked] - 1
                popped_token, path_tokens[last_byte] = path_tokens[last_byte], NO_TOKEN
                pos[blocked] -= self.length[popped_token]
                token[blocked] = self.shorter[popped_token]

            unfinished = np.flatnonzero(pos < word_end)
            pos = pos[unfinished]
            word_end = word_end[unfinished]
            token = token[unfinished]
        token_ends = np.flatnonzero(path_tokens != NO_TOKEN)
        return to_list_array(
            path_tokens[token_ends], np.diff(np.searchsorted(token_ends, offsets))
        )

    def _longest(
        self, word_bytes: np.ndarray, pos: np.ndarray, word_end: np.ndarray
    ) -> np.ndarray:
        """Return the longest token starting at each byte offset in ``pos``, up to ``word_end`` (exclusive)."""
        longest = np.empty(len(pos), np.intp)
        active = np.arange(len(pos))
        node = np.full(len(pos), ROOT_NODE)
        while len(active):
            entry = node << 8 | word_bytes[pos]
            child = self.children[
                self.pages[entry >> PAGE_BITS] + (entry & PAGE_OFFSET_MASK)
            ].astype(np.intp)
            pos = pos + 1
            is_done = (child == ROOT_NODE) | (pos == word_end)
            done = np.flatnonzero(is_done)
            pending = np.flatnonzero(~is_done)
            last_node = child[done]
            longest[active[done]] = np.where(
                last_node == ROOT_NODE,
                self.within_word[node[done]],
                self.ending_word[last_node],
            )
            active = active[pending]
            node = child[pending]
            pos = pos[pending]
            word_end = word_end[pending]
        return longest


def build_encoder_tables(
    automaton: Automaton, label_to_bytes: Callable[[str], bytes]
) -> EncoderTables:
    """Build the lookup tables for an automaton, whose vocabulary must have a token for every byte value."""
    inner_tokens = {
        label_to_bytes(label): token for label, token in automaton.inner.items()
    }
    final_tokens = {
        label_to_bytes(label): token for label, token in automaton.final.items()
    }
    if any(
        bytes([byte]) not in tokens
        for tokens in (inner_tokens, final_tokens)
        for byte in range(256)
    ):
        raise ValueError("the vocabulary lacks a token for some byte")

    prefixes = sorted(
        {
            label[:size]
            for label in (*inner_tokens, *final_tokens)
            for size in range(len(label) + 1)
        }
    )
    node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
    entries = []
    within_word = [NO_TOKEN]
    ending_word = [NO_TOKEN]
    for prefix in prefixes[1:]:
        parent = node_by_prefix[prefix[:-1]]
        entries.append(parent << 8 | prefix[-1])
        within_word.append(inner_tokens.get(prefix, within_word[parent]))
        ending_word.append(final_tokens.get(prefix, within_word[parent]))

    length, shorter = np.full((2, len(automaton.column)), NO_TOKEN, np.int32)
    for label, token in (*inner_tokens.items(), *final_tokens.items()):
        length[token], shorter[token] = (
            len(label),
            within_word[node_by_prefix[label[:-1]]],
        )
    node_tables = np.array([within_word, ending_word], np.int32)
    return EncoderTables(
        *_build_paged_trie(np.array(entries), len(prefixes)),
        *node_tables,
        length,
        shorter,
        *_build_transition_tables(automaton),
    )


def _build_paged_trie(
    entries: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build ``pages`` and ``children`` from ``entries``, the transition table index of each non-root node."""
    used_pages, page_no = np.unique(entries >> PAGE_BITS, return_inverse=True)
    pages = np.zeros(num_nodes << 8 >> PAGE_BITS, np.int32)
    children = np.zeros((len(used_pages) + 1) << PAGE_BITS, np.int32)
    page_starts = pages[entries >> PAGE_BITS] = (page_no + 1) << PAGE_BITS
    children[page_starts + (entries & PAGE_OFFSET_MASK)] = np.arange(
        ROOT_NODE + 1, num_nodes
    )
    return pages, children


def _build_transition_tables(automaton: Automaton) -> tuple[np.ndarray, ...]:
    """Build ``column``, ``target_row`` and ``closed``. Only states from which a word can continue get a row."""
    states = sorted(
        {START_STATE, *(automaton.target[token] for token in automaton.inner.values())}
    )
    width = len(automaton.column)
    row_offsets = {state: i * width for i, state in enumerate(states)}
    closed = np.concatenate(
        [
            np.array(automaton.closed[state], np.int64) + offset
            for state, offset in row_offsets.items()
        ]
    )
    target_row = [row_offsets.get(state, 0) for state in automaton.target]
    min_dtype = np.min_scalar_type(len(states) * width)
    return tuple(
        np.array(values, min_dtype) for values in (automaton.column, target_row, closed)
    )
