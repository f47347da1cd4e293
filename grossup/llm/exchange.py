"""Exchange clustering: reassign words between classes to maximise the likelihood of a class bigram model.

Move gains follow Martin, Liermann and Ney (1998). As in Uszkoreit and Brants (2008), tasks evaluate the moves
of all words in parallel, a subset of the moves is applied, and the class counts are then recomputed.
"""

import logging
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grossup.errors import SettingsError
from grossup.llm.batches import map_batches, mix_hash64
from grossup.llm.count_blocks import entries_of, pack, sum_in_blocks, unpack
from grossup.operators.frames import aggregate
from grossup.sources.scratch import materialise, releasing_scratch

log = logging.getLogger("grossup")

# A bigram key stores the second unit's ID in this many low bits.
UNIT_BITS = 32
UNIT_MASK = (1 << UNIT_BITS) - 1

# Size limit for the broadcast class assignments, which take one byte per unit for up to 256 classes.
MAX_CLASS_BYTES = 256 << 20

UNITS_PER_ROW = 512

# A unit is heavy (high-frequency) if its token count exceeds this fraction of the average class's token count.
HEAVY_UNIT_SHARE = 1 / 16

# The initial assignment is arbitrary, so all units may move simultaneously for this many passes.
JOINT_PASSES = 2


class Clustering(NamedTuple):
    """Class assignments, class bigram counts and convergence status.

    ``remaining_gain`` is the sum of the per-token log-likelihood gains of every unit's best move, each taken alone.
    """

    class_of: np.ndarray
    counts: np.ndarray
    passes: int
    remaining_gain: float
    converged: bool


class Moves(NamedTuple):
    units: np.ndarray
    classes: np.ndarray
    gain: float


@releasing_scratch
def exchange_clusters(
    bigrams: DataFrame,
    units: int,
    classes: int,
    blocks: int,
    tolerance: float,
    passes: int | None = None,
) -> Clustering:
    """Run exchange clustering until the remaining gain is within ``tolerance`` or the ``passes`` limit is reached.

    ``bigrams`` holds blocks of bigram counts, with unit IDs below ``units``. The units are partitioned into
    ``blocks`` together with all their neighbour counts, so tasks only need to share the class assignments.

    Simultaneous moves can cancel each other's gain, especially when light units follow a heavy neighbour that is
    also changing class. After the initial joint passes, each pass therefore moves either the heavy or the light
    units, whichever group has the higher expected gain. A pass that does not improve the likelihood is discarded,
    and half as many units from that group are moved next time.
    """
    class_dtype = np.min_scalar_type(classes - 1)
    if units * class_dtype.itemsize > MAX_CLASS_BYTES:
        raise SettingsError(
            f"the classes of {units} words are too large to broadcast; raise the count floor"
        )

    def add_reversed_pairs(*block: bytes) -> tuple:
        pairs, counts = entries_of(*block)
        reversed_pairs = (pairs & UNIT_MASK) << UNIT_BITS | (
            (pairs >> UNIT_BITS) + units
        )
        return np.concatenate([pairs, reversed_pairs]), np.tile(counts, 2)

    # Skew is bounded: even the most frequent unit has at most one entry per neighbouring unit in each direction.
    neighbours = materialise(
        sum_in_blocks(bigrams, add_reversed_pairs, blocks, UNIT_BITS), "neighbours"
    )

    class_of = np.resize(np.arange(classes, dtype=class_dtype), units)
    contexts, counts = _compute_context_stats(neighbours, class_of, classes)
    best_moves, strides = _find_best_moves(contexts, counts), {False: 2, True: 1}
    for pass_no in count():
        remaining_gain = sum(moves.gain for moves in best_moves.values()) / max(
            counts.sum(), 1
        )
        if remaining_gain <= tolerance or pass_no == passes:
            log.info(
                "exchange clustering: %d units, %d passes, remaining gain %.4f",
                units,
                pass_no,
                remaining_gain,
            )
            return Clustering(
                class_of, counts, pass_no, remaining_gain, remaining_gain <= tolerance
            )

        group = max(
            best_moves,
            key=lambda is_heavy: best_moves[is_heavy].gain / strides[is_heavy],
        )
        proposed = class_of.copy()
        for is_heavy, stride in (
            dict.fromkeys(best_moves, 1)
            if pass_no < JOINT_PASSES
            else {group: strides[group]}
        ).items():
            moves = best_moves[is_heavy]
            sampled = np.argsort(mix_hash64(pass_no << UNIT_BITS | moves.units))[
                ::stride
            ]
            proposed[moves.units[sampled]] = moves.classes[sampled]
        contexts, proposed_counts = _compute_context_stats(
            neighbours, proposed, classes
        )
        if log_likelihood(proposed_counts) > log_likelihood(counts):
            class_of, counts, best_moves = (
                proposed,
                proposed_counts,
                _find_best_moves(contexts, proposed_counts),
            )
            strides[group] = max(strides[group] // 2, 1 if group else 2)
        elif strides[group] > 2 * len(best_moves[group].units):
            # Even a single move failed, so this group's estimated gain is only floating-point error.
            del best_moves[group]
        else:
            strides[group] *= 2


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(base: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(base + increment) - _n_log_n(base)


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return (
        _n_log_n(counts).sum()
        - _n_log_n(counts.sum(axis=0)).sum()
        - _n_log_n(counts.sum(axis=1)).sum()
    )


def compute_move_gains(
    counts: np.ndarray,
    current_class: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return, for each unit and class, the log-likelihood gain of moving only that unit to that class.

    Each unit has a ``current_class`` and a row of per-class counts in ``successors`` and ``predecessors``.
    Those counts exclude ``self_loops``, the number of times the unit follows itself.
    """

    def compute_row_gains(
        matrix: np.ndarray, context: np.ndarray, opposite_context: np.ndarray
    ) -> np.ndarray:
        unit, neighbour_class = np.nonzero(context)
        increment = context[unit, neighbour_class]
        base = matrix.T[neighbour_class]
        same_class = neighbour_class == current_class[unit]
        base[same_class] -= opposite_context[unit[same_class]]
        base[np.arange(len(unit)), current_class[unit]] -= (
            increment + same_class * self_loops[unit]
        )
        sums = np.zeros(context.shape)
        unit_starts = np.flatnonzero(np.diff(unit, prepend=-1))
        sums[unit[unit_starts]] = np.add.reduceat(
            _n_log_n_delta(base, increment[:, None]), unit_starts
        )
        return sums

    is_current = current_class[:, None] == np.arange(len(counts))
    unit_diag = successors + predecessors + self_loops[:, None]
    base_diag = counts.diagonal() - is_current * unit_diag
    gain = compute_row_gains(counts, successors, predecessors) + compute_row_gains(
        counts.T, predecessors, successors
    )
    gain += (
        _n_log_n_delta(base_diag, unit_diag)
        - _n_log_n_delta(base_diag, successors)
        - _n_log_n_delta(base_diag, predecessors)
    )
    for totals, neighbour_counts in (
        (counts.sum(axis=1), successors),
        (counts.sum(axis=0), predecessors),
    ):
        token_counts = (neighbour_counts.sum(axis=1) + self_loops)[:, None]
        gain -= _n_log_n_delta(totals - is_current * token_counts, token_counts)
    return gain - gain[is_current][:, None]


def _iter_context_rows(
    packed_keys: bytes, counts: bytes, class_of: np.ndarray, classes: int
) -> Iterator[tuple]:
    """Yield packed contexts and partial class bigram counts for each chunk of units in a neighbour block.

    A unit's context is its ID, its class, its self-loop count, and its successor and predecessor counts per class.
    """
    keys, counts = entries_of(packed_keys, counts)
    unit = keys >> UNIT_BITS
    neighbour = keys & UNIT_MASK
    is_first = np.diff(unit, prepend=-1) > 0
    unit_ids = unit[is_first]
    row = np.cumsum(is_first) - 1
    side_idx = 2 * row + (neighbour >= len(class_of))
    class_counts = np.bincount(
        side_idx * classes + class_of.take(neighbour, mode="wrap"),
        counts,
        len(unit_ids) * 2 * classes,
    )
    class_counts = class_counts.reshape(-1, 2, classes)
    self_loops = np.bincount(row, counts * (unit == neighbour))

    for start in range(0, len(unit_ids), UNITS_PER_ROW):
        chunk = slice(start, start + UNITS_PER_ROW)
        partial_counts = np.zeros((classes, classes))
        current_class = class_of[unit_ids[chunk]]
        chunk_counts = class_counts[chunk]
        np.add.at(partial_counts, current_class, chunk_counts[:, 0])
        chunk_counts[np.arange(len(current_class)), :, current_class] -= self_loops[
            chunk, None
        ]
        context = np.column_stack(
            [
                unit_ids[chunk],
                current_class,
                self_loops[chunk],
                chunk_counts.reshape(len(current_class), -1),
            ]
        )
        yield pack(context.ravel()), partial_counts.ravel()


def _compute_context_stats(
    neighbours: DataFrame, class_of: np.ndarray, classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialised unit contexts and the class bigram counts for the given class assignments."""
    class_of_bc = neighbours.sparkSession.sparkContext.broadcast(class_of)

    def build_contexts(packed_keys: pa.Array, counts: pa.Array) -> tuple:
        blocks = zip(packed_keys.to_pylist(), counts.to_pylist())
        return tuple(
            zip(
                *(
                    row
                    for block in blocks
                    for row in _iter_context_rows(*block, class_of_bc.value, classes)
                )
            )
        )

    contexts = materialise(
        map_batches(
            neighbours, build_contexts, "context binary, partial array<double>"
        ),
        "contexts",
    )
    class_of_bc.destroy()
    cells = aggregate(
        contexts.selectExpr("posexplode(partial) AS (cell, n)"), ["cell"], n="sum(n)"
    ).toArrow()
    counts = np.bincount(cells["cell"].to_numpy(), cells["n"].to_numpy(), classes**2)
    return contexts.select("context"), counts.reshape(classes, classes)


def _find_best_moves(contexts: DataFrame, counts: np.ndarray) -> dict[bool, Moves]:
    """Return each unit's best improving move, grouped by whether the unit is heavy. Ties keep the current class."""

    def select_moves(packed_contexts: pa.Array) -> tuple:
        move_rows = []
        for context in packed_contexts.to_pylist():
            headers, successors, predecessors = np.hsplit(
                unpack(context).reshape(-1, 3 + 2 * len(counts)), [3, 3 + len(counts)]
            )
            unit, current_class, self_loops = headers.T
            gains = compute_move_gains(
                counts, current_class, successors, predecessors, self_loops
            )
            best_gain = gains.max(axis=1)
            heavy_mask = successors.sum(
                axis=1
            ) + self_loops > HEAVY_UNIT_SHARE * counts.sum() / len(counts)
            for is_heavy in (False, True):
                mask = (best_gain > 1e-6) & (heavy_mask == is_heavy)
                move_rows.append(
                    (
                        is_heavy,
                        pack(unit[mask]),
                        pack(gains[mask].argmax(axis=1)),
                        best_gain[mask].sum(),
                    )
                )
        return tuple(zip(*move_rows))

    rows = map_batches(
        contexts,
        select_moves,
        "is_heavy boolean, units binary, classes binary, gain double",
    ).collect()

    def merge_moves(is_heavy: bool) -> Moves:
        units, classes, gains = zip(
            *(row[1:] for row in rows if row.is_heavy == is_heavy)
        )
        return Moves(
            np.concatenate(list(map(unpack, units))),
            np.concatenate(list(map(unpack, classes))),
            sum(gains),
        )

    return {
        is_heavy: merge_moves(is_heavy)
        for is_heavy in sorted({row.is_heavy for row in rows if row.gain})
    }
