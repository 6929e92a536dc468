"""Bin-pack document pieces into sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into pools of bounded size. Several islands evolve packings of the same pool, each in its
own task, and between epochs a shuffle migrates every island's best packing to the next island of its pool. Crossover
injects whole well-filled bins from one parent into the other, removes the bins that now hold duplicate pieces, and
reinserts the displaced pieces by best fit. The initial population includes best-fit decreasing, so no pool does
worse than that baseline.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from sparkscore.llm.corpus import materialize, materialize_with_total

MAX_INJECTED_BINS = 8
MAX_DISSOLVED_BINS = 8

_UNPLACED = -1
_BIN_BITS = 32
_POPULATION_SCHEMA = "island int, lengths array<bigint>, bins array<bigint>, n_bins bigint, squared_loads bigint"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The same settings give the same packing regardless of input partitioning."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children_per_epoch: int = 32
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to pieces such as those from ``tokenize_documents``.

    Each row is keyed by ``doc_id`` and ``piece`` and must have a ``length`` from 1 to ``capacity``; any other length
    fails the job. Pieces of equal length are placed in id order. Other columns do not affect the search and pass
    through, unless their name collides with an output column.
    """
    pieces, n_pieces = materialize_with_total(
        pieces.drop("sequence_id", "offset"), lit(1)
    )
    n_pools = max(math.ceil(n_pieces / config.pool_pieces), 1)
    pool = pmod(xxhash64("doc_id", "piece"), n_pools).alias("pool")
    longest_first = sort_array(
        collect_list(struct("length", "doc_id", "piece")), asc=False
    )
    pools = materialize(
        pieces.select(pool, "length", "doc_id", "piece")
        .groupBy("pool")
        .agg(longest_first.alias("items"))
    )

    first_island = (col("pool") * config.islands).cast("int")
    population = pools.select(
        explode(sequence(first_island, first_island + config.islands - 1)).alias(
            "island"
        ),
        col("items.length").cast("array<bigint>").alias("lengths"),
    )
    for epoch in range(config.epochs):
        islands = population.repartition(n_pools, "island").groupBy("island")
        population = islands.applyInArrow(
            _make_epoch_fn(capacity, config, epoch), _POPULATION_SCHEMA
        )
    fittest = min_by("bins", struct("n_bins", -col("squared_loads"), "bins")).alias(
        "bins"
    )
    best = population.groupBy(expr(f"island div {config.islands} AS pool")).agg(fittest)

    assigned = pools.join(best, "pool").select(
        "pool", inline(arrays_zip("items", "bins"))
    )
    assigned = assigned.select(
        "items.*", (shiftleft("pool", _BIN_BITS) + col("bins")).alias("sequence_id")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("doc_id", "piece")
    )
    placements = assigned.select(
        "doc_id", "piece", "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_documents`` pieces into one row per sequence.

    Each row has the token ``ids`` and the ``doc_ids`` that start at the corresponding ``offsets``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _make_epoch_fn(
    capacity: int, config: EvolutionConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve(table: pa.Table) -> pa.Table:
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy(zero_copy_only=False)
        island = Island(
            lengths, capacity, np.random.default_rng([config.seed, island_id, epoch])
        )
        if epoch == 0:
            population = island.founders(config.population)
        else:
            population = [
                island.judged(bins.values.to_numpy()) for bins in table["bins"]
            ]
        survivors = island.evolved(
            population, config.population, config.children_per_epoch
        )
        next_island_id = (
            island_id - island_id % config.islands + (island_id + 1) % config.islands
        )
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "island": pa.array(
                    [island_id] * len(survivors) + [next_island_id], pa.int32()
                ),
                "lengths": [lengths] * len(packings),
                "bins": [packing.bins for packing in packings],
                "n_bins": [len(packing.loads) for packing in packings],
                "squared_loads": [packing.squared_loads for packing in packings],
            }
        )

    return evolve


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each piece's bin index and each bin's load. Bins are numbered consecutively."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def squared_loads(self) -> int:
        """Sum of squared bin loads. For the same bin count, a higher value means some bin is closer to empty."""
        return int(self.loads @ self.loads)


class Island:
    """The genetic operators for one pool of pieces."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def judged(self, bins: np.ndarray) -> Packing:
        """Build a packing from bin assignments by computing the load of each bin."""
        return Packing(bins, np.bincount(bins, self._lengths).astype(np.int64))

    def founders(self, size: int) -> list[Packing]:
        """Create the initial population: best-fit decreasing, then best fit with increasingly noisy orderings."""
        return [
            self._completed(np.full(len(self._lengths), _UNPLACED), noise=i / size)
            for i in range(size)
        ]

    def evolved(
        self, population: list[Packing], size: int, n_children: int
    ) -> list[Packing]:
        """Breed up to ``n_children`` one at a time and return the ``size`` fittest packings, best first."""
        population = self._fittest(population, size)
        min_bins = -(-self._lengths.sum() // self._capacity)
        for _ in range(n_children):
            if len(population[0].loads) == min_bins:
                break
            candidate_a, candidate_b, donor = self._random.integers(
                len(population), size=3
            )
            child = self._child(
                population[min(candidate_a, candidate_b)], population[donor]
            )
            population = self._fittest([*population, child], size)
        return population

    @staticmethod
    def _fittest(population: list[Packing], size: int) -> list[Packing]:
        """Select the best packings regardless of input order, deduplicating by fitness to preserve diversity."""
        ordered = sorted(population, key=lambda packing: packing.bins.tobytes())
        by_fitness = {
            (len(packing.loads), -packing.squared_loads): packing for packing in ordered
        }
        return [by_fitness[fitness] for fitness in sorted(by_fitness)[:size]]

    def _child(self, recipient: Packing, donor: Packing) -> Packing:
        well_filled = np.flatnonzero(donor.loads >= np.median(donor.loads))
        is_injected = np.isin(donor.bins, self._some(well_filled, MAX_INJECTED_BINS))
        # Mutation: also remove the least-loaded bin and a few others with spare capacity.
        underfilled = self._some(
            np.flatnonzero(recipient.loads < self._capacity), MAX_DISSOLVED_BINS
        )
        removed_bins = np.concatenate(
            [recipient.bins[is_injected], underfilled, [recipient.loads.argmin()]]
        )
        bins = np.where(
            np.isin(recipient.bins, removed_bins), _UNPLACED, recipient.bins
        )
        bins[is_injected] = len(recipient.loads) + donor.bins[is_injected]
        return self._completed(bins, noise=self._random.choice([0, 0.1, 0.5]))

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.permutation(bins)[: self._random.integers(max_count) + 1]

    def _completed(self, bins: np.ndarray, noise: float) -> Packing:
        """Assign unplaced pieces by best fit, in decreasing length order perturbed by ``noise``."""
        is_placed = bins != _UNPLACED
        unplaced = np.flatnonzero(bins == _UNPLACED)
        loads = np.bincount(bins[is_placed], self._lengths[is_placed]).astype(np.int64)
        bins[is_placed] = (np.cumsum(loads > 0) - 1)[bins[is_placed]]
        free_space = self._capacity - loads[loads > 0]
        priority = self._lengths[unplaced] * (
            1 + noise * self._random.random(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]

        # Encode each open bin as one sort key: free space in the high bits, bin index in the low bits.
        open_bins = np.sort(
            (free_space << _BIN_BITS | np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        n_bins, assigned_keys = len(free_space), []
        for length_key in (self._lengths[unplaced] << _BIN_BITS).tolist():
            best_fit = bisect_left(open_bins, length_key)
            if best_fit < len(open_bins):
                bin_key = open_bins.pop(best_fit) - length_key
            else:
                bin_key = (self._capacity << _BIN_BITS | n_bins) - length_key
                n_bins = n_bins + 1
            if bin_key >> _BIN_BITS:
                insort(open_bins, bin_key)
            assigned_keys.append(bin_key)
        bins[unplaced] = np.array(assigned_keys, np.int64) & ((1 << _BIN_BITS) - 1)
        return self.judged(bins)
