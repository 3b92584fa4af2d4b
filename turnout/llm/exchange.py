"""Exchange clustering of words into classes, to maximise the likelihood of a class bigram model.

Bigram counts stay distributed. In each sweep, tasks compute the best class for each of their
units from the current class counts, and the moves are then applied in one batch (Uszkoreit and
Brants, 2008). A *unit* is the item being clustered: a single word or a group of rare words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout import settings
from turnout.llm.batches import run_bounds, run_starts
from turnout.session import materialize

# The unit marking the start and end of every text. It has a dedicated class with the same id.
BOUNDARY = 0

SHARD_SCHEMA = "shard long, cells binary"

_CELLS_PER_SHARD = 1 << 22
_MOVES_SCHEMA = pa.schema(
    {
        "unit": pa.int64(),
        "target": pa.int64(),
        "gain": pa.float64(),
        "frequency": pa.float64(),
    }
)

# Convergence threshold on the total gain of all candidate moves, in nats per token.
# Equivalent to a 0.5% change in perplexity.
_TOLERANCE = 5e-3


@dataclass(frozen=True)
class NeighbourLayout:
    """Sparse, sharded layout of each unit's successor and predecessor counts.

    A shard holds every ``shards``-th unit and has a fixed size regardless of unit frequency.
    """

    units: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return min(self.units, math.ceil(2 * self.units**2 / _CELLS_PER_SHARD))

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shard dimensions: units, directions (successors, then predecessors), neighbours."""
        return math.ceil(self.units / self.shards), 2, self.units

    def count(self, previous: np.ndarray, current: np.ndarray) -> pa.RecordBatch:
        """Return partial counts per shard for a batch of bigrams."""
        shard_size = math.prod(self.shape)
        row, shard = np.divmod(np.arange(self.units), self.shards)
        offsets = shard * shard_size + row * 2 * self.units
        cells = np.append(
            offsets[previous] + current, offsets[current] + self.units + previous
        )
        cells.sort()
        starts = np.flatnonzero(run_starts(cells))
        counts = np.diff(starts, append=len(cells))
        shards, cells = np.divmod(cells[starts], shard_size)
        rows = [
            {
                "shard": shards[start],
                "cells": _compress_counts(cells[start:stop], counts[start:stop]),
            }
            for start, stop in run_bounds(shards)
        ]
        return pa.RecordBatch.from_pylist(rows)

    def add_up(self, partial_counts: DataFrame) -> DataFrame:
        """Sum partial counts by shard, with salted pre-aggregation if tasks outnumber shards."""
        shard_size = math.prod(self.shape)

        def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shard_size, np.int64)
            for shard, cells, counts in _decompress_counts(batches):
                totals[cells] += counts
            cells = np.flatnonzero(totals != 0)
            yield pa.record_batch(
                {"shard": [shard], "cells": [_compress_counts(cells, totals[cells])]}
            )

        spark = partial_counts.sparkSession
        n_partitions = settings.shuffle_partitions(spark)
        if (n_salts := n_partitions // self.shards) > 1:
            salted = partial_counts.withColumn("salt", F.spark_partition_id() % n_salts)
            partial_counts = salted.groupBy("shard", "salt").applyInArrow(
                sum_counts, SHARD_SCHEMA
            )
        by_shard = partial_counts.repartition(
            min(n_partitions, self.shards), "shard"
        ).groupBy("shard")
        merged_counts = materialize(by_shard.applyInArrow(sum_counts, SHARD_SCHEMA))
        return merged_counts.coalesce(spark.sparkContext.defaultParallelism)

    def profiles(
        self, batches: Iterator[pa.RecordBatch], class_of: np.ndarray, n_classes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each shard's units, counts by direction and neighbour class, and self-loop counts."""
        for shard, cells, counts in _decompress_counts(batches):
            units = np.arange(shard, self.units, self.shards)
            rows, neighbours = np.divmod(cells, self.units)
            bins = rows * n_classes + class_of[neighbours]
            by_class = np.bincount(bins, counts, len(units) * 2 * n_classes).reshape(
                -1, 2, n_classes
            )
            self_loop_cells = np.arange(len(units)) * 2 * self.units + units
            indices = np.minimum(
                np.searchsorted(cells, self_loop_cells), len(cells) - 1
            )
            yield units, by_class, counts[indices] * (cells[indices] == self_loop_cells)


@dataclass(frozen=True)
class Clustering:
    """Each unit's class, the class transition counts, and whether clustering converged.

    A run that reaches its sweep limit still produces a valid, though weaker, model.
    """

    class_of: np.ndarray
    transitions: np.ndarray
    converged: bool


def cluster(
    counts: DataFrame, layout: NeighbourLayout, n_classes: int, max_sweeps: int
) -> Clustering:
    """Assign units to ``n_classes`` classes, including the boundary class.

    Moves that help individually can hurt in combination, especially when many target a small class.
    Each class therefore accepts its highest-gain moves only up to a fraction of its size. A sweep
    that fails to improve the likelihood is discarded and retried with a smaller fraction, so the
    likelihood never decreases.
    """
    class_of = np.append(BOUNDARY, 1 + np.arange(layout.units - 1) % (n_classes - 1))
    transitions = _count_transitions(counts, layout, class_of, n_classes)
    capacity_fraction, moves = 1.0, None
    for _ in range(max_sweeps):
        if moves is None:
            moves = _find_best_moves(counts, layout, class_of, transitions)
        if moves["gain"].to_numpy().sum() <= _TOLERANCE * transitions.sum():
            return Clustering(class_of, transitions, True)
        new_class_of = _apply_moves(
            class_of, moves, capacity_fraction * transitions.sum(axis=1)
        )
        new_transitions = _count_transitions(counts, layout, new_class_of, n_classes)
        if class_likelihood(new_transitions) > class_likelihood(transitions):
            class_of = new_class_of
            transitions = new_transitions
            moves = None
        else:
            capacity_fraction = capacity_fraction / 2
            moves = moves[: (len(moves) + 1) // 2]
    return Clustering(class_of, transitions, False)


def class_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _xlogx(transitions).sum() - 2 * _xlogx(transitions.sum(axis=1)).sum()


def move_gains(
    transitions: np.ndarray, source_class: int, profile: np.ndarray, self_loops: int
) -> np.ndarray:
    """Return the ``class_likelihood`` change for moving a unit from ``source_class`` to each class.

    ``profile`` holds the unit's successor and predecessor counts by class, and ``self_loops`` is
    the number of times it follows itself.
    """
    frequency = profile[0].sum()
    successors, predecessors = profile.copy()
    successors[source_class] -= self_loops
    predecessors[source_class] -= self_loops
    remaining = transitions.astype(np.float64)
    remaining[source_class, :] -= successors
    remaining[:, source_class] -= predecessors
    remaining[source_class, source_class] -= self_loops

    baseline = _xlogx(remaining)
    diagonal = remaining.diagonal()
    class_sizes = transitions.sum(axis=1, dtype=float)
    class_sizes[source_class] -= frequency
    gains = (
        (_xlogx(remaining + successors) - baseline).sum(axis=1)
        + (_xlogx(remaining + predecessors[:, None]) - baseline).sum(axis=0)
        # The diagonal cell is in both the row and the column, and also includes the self-loops.
        + _xlogx(diagonal + successors + predecessors + self_loops)
        - _xlogx(diagonal + successors)
        - _xlogx(diagonal + predecessors)
        + baseline.diagonal()
        - 2 * (_xlogx(class_sizes + frequency) - _xlogx(class_sizes))
    )
    return gains - gains[source_class]


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _compress_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress cell deltas and counts. Most are small, so byte shuffling improves compression."""
    values = np.append(np.diff(cells, prepend=0), counts).astype("<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for shard, compressed in zip(batch["shard"].to_pylist(), batch["cells"]):
            byte_planes = np.frombuffer(
                zstandard.decompress(compressed.as_py()), np.uint8
            ).reshape(8, -1)
            deltas, counts = np.stack(byte_planes, axis=1).view("<i8").reshape(2, -1)
            yield shard, np.cumsum(deltas), counts


def _count_transitions(
    counts: DataFrame, layout: NeighbourLayout, class_of: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((n_classes, n_classes))
        for units, profiles, _ in layout.profiles(batches, class_of, n_classes):
            np.add.at(partial, class_of[units], profiles[:, 0])
        yield pa.record_batch({"partial": [partial.astype(np.int64).tobytes()]})

    # Safe to collect: one small matrix per task, and no more tasks than shards.
    partials = counts.mapInArrow(count_partition, "partial binary").collect()
    zeros = np.zeros(n_classes * n_classes, np.int64)
    return sum((np.frombuffer(row[0], np.int64) for row in partials), zeros).reshape(
        n_classes, -1
    )


def _find_best_moves(
    counts: DataFrame,
    layout: NeighbourLayout,
    class_of: np.ndarray,
    transitions: np.ndarray,
) -> pa.Table:
    """Return the best move for each unit with a positive gain, sorted by descending gain."""

    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, profiles, self_loops in layout.profiles(
            batches, class_of, len(transitions)
        ):
            frequencies = profiles[:, 0].sum(axis=1)
            moves = []
            for row in np.flatnonzero((frequencies > 0) & (units != BOUNDARY)):
                gains = move_gains(
                    transitions, class_of[units[row]], profiles[row], self_loops[row]
                )
                gains[BOUNDARY] = 0
                if gains.max() > 0:
                    move = units[row], gains.argmax(), gains.max(), frequencies[row]
                    moves.append(dict(zip(_MOVES_SCHEMA.names, move, strict=True)))
            yield pa.RecordBatch.from_pylist(moves, _MOVES_SCHEMA)

    best_moves = counts.mapInArrow(
        propose_moves, from_arrow_schema(_MOVES_SCHEMA)
    ).toArrow()
    return best_moves.sort_by([("gain", "descending"), ("unit", "ascending")])


def _apply_moves(
    class_of: np.ndarray, moves: pa.Table, capacity: np.ndarray
) -> np.ndarray:
    """Return the class assignments after applying moves up to each target class's capacity.

    The first move into each class is always accepted.
    """
    new_class_of = class_of.copy()
    capacity = capacity.astype(np.float64)
    for move in moves.to_pylist():
        if capacity[move["target"]] >= 0:
            new_class_of[move["unit"]] = move["target"]
            capacity[move["target"]] -= move["frequency"]
    return new_class_of
