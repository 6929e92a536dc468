"""Jaccard similarity join within one tile (a bounded group of sorted sets), with skipping at two levels.

Index level: each posting list is split into blocks of equal-sized sets, sorted by the token's position in the set.
A block scan stops at the first entry that fails the position filter. Answer level: once a set's overlaps with all
others are known, those of a highly similar set are computed incrementally from the few tokens that differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from sparkscore.llm.batches import concat_ranges, run_start_mask

_NO_POSITION = 1 << 31


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``part / whole``, with derived bounds computed in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a rational threshold from a decimal such as 0.9."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def overlap(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the minimum number of tokens that two sets must share to meet the threshold."""
        return -(-self.part * (size + other_size) // (self.part + self.whole))

    def smallest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-self.part * size // self.whole)


@dataclass(frozen=True)
class TileMember:
    """A set in a tile. ``listed`` holds the positions of its prefix tokens whose posting lists belong to this tile."""

    tokens: np.ndarray
    listed: np.ndarray
    is_indexed: bool
    side: int


def find_links_in_tile(
    members: Sequence[TileMember], threshold: JaccardThreshold, cross_side_only: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a member's index with the indices of the earlier members it matches. Members must be sorted by size.

    Each pair is emitted exactly once, by the tile that owns the posting list of its first common token.
    """
    sizes = np.array([len(member.tokens) for member in members])
    sides = np.array([member.side for member in members])
    prefix_index = _BlockIndex(members, threshold)
    token_index = None

    def probe_candidates(member_idx: int) -> np.ndarray:
        match_pos = prefix_index.probe(members[member_idx])[:member_idx]
        return (
            np.where(sides[:member_idx] == sides[member_idx], _NO_POSITION, match_pos)
            if cross_side_only
            else match_pos
        )

    is_pending = np.ones(len(members), bool)
    for pivot in range(len(members) - 1, 0, -1):
        if not is_pending[pivot] or probe_candidates(pivot).min() == _NO_POSITION:
            is_pending[pivot] = False
            continue
        token_index = token_index or _TokenIndex(members)
        pivot_tokens = members[pivot].tokens
        pivot_overlaps = token_index.overlaps(pivot_tokens)
        similar_members = np.flatnonzero(
            is_pending & (2 * (sizes + sizes[pivot] - 2 * pivot_overlaps) < sizes)
        )
        is_pending[similar_members] = False
        for member_idx in similar_members.tolist():
            current, match_pos = members[member_idx], probe_candidates(member_idx)
            candidates = np.flatnonzero(match_pos < _NO_POSITION)
            if len(candidates) == 0:
                continue
            n_added = token_index.overlaps(
                _exclude_values(current.tokens, pivot_tokens)
            )
            n_removed = token_index.overlaps(
                _exclude_values(pivot_tokens, current.tokens)
            )
            overlaps = (pivot_overlaps + n_added - n_removed)[candidates]
            matches = candidates[
                overlaps >= threshold.overlap(sizes[member_idx], sizes[candidates])
            ]
            if len(matches):
                other_tile_pos = _exclude_values(
                    np.arange(match_pos[matches].max()), current.listed
                )
                yield member_idx, matches[
                    match_pos[matches]
                    < token_index.first_shared(current.tokens, other_tile_pos)[matches]
                ]


def _exclude_values(values: np.ndarray, sorted_exclusions: np.ndarray) -> np.ndarray:
    return values[
        sorted_exclusions.take(np.searchsorted(sorted_exclusions, values), mode="clip")
        != values
    ]


def _min_position_per_member(
    n_members: int, members: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    min_positions = np.full(n_members, _NO_POSITION)
    np.minimum.at(min_positions, members, positions)
    return min_positions


class _BlockIndex:
    """Inverted index over the tile's prefix tokens."""

    def __init__(self, members: Sequence[TileMember], threshold: JaccardThreshold):
        self._threshold = threshold
        self._n_members = len(members)
        member_idx = np.repeat(
            np.arange(len(members)), [len(m.listed) for m in members]
        )
        positions = np.concatenate([m.listed for m in members])
        tokens = np.concatenate([m.tokens[m.listed] for m in members])
        sizes = np.array([len(m.tokens) for m in members])[member_idx]
        order = np.lexsort((positions, sizes, tokens))
        order = order[np.array([m.is_indexed for m in members])[member_idx[order]]]

        is_block_start = run_start_mask(tokens[order]) | run_start_mask(sizes[order])
        self._first_entry = np.flatnonzero(is_block_start)
        self._token = tokens[order][is_block_start]
        self._size = sizes[order][is_block_start]
        self._entry_key = (np.cumsum(is_block_start) - 1) * _NO_POSITION + positions[
            order
        ]
        self._entry_member = member_idx[order]

    def probe(self, member: TileMember) -> np.ndarray:
        """For each set, return the first matching position in ``member`` that passes the length and position filters."""
        size = len(member.tokens)
        tokens = member.tokens[member.listed]
        starts = np.searchsorted(self._token, tokens)
        n_blocks = np.searchsorted(self._token, tokens, "right") - starts
        blocks = concat_ranges(starts, n_blocks)
        positions = np.repeat(member.listed, n_blocks)
        min_overlap = self._threshold.overlap(size, self._size[blocks])
        max_positions = self._size[blocks] - min_overlap
        passes_filters = (
            (self._size[blocks] <= size)
            & (max_positions >= 0)
            & (size - positions >= min_overlap)
        )
        blocks = blocks[passes_filters]
        positions = positions[passes_filters]
        max_positions = max_positions[passes_filters]
        starts = self._first_entry[blocks]
        n_entries = (
            np.searchsorted(
                self._entry_key, blocks * _NO_POSITION + max_positions, "right"
            )
            - starts
        )
        candidates = self._entry_member[concat_ranges(starts, n_entries)]
        return _min_position_per_member(
            self._n_members, candidates, np.repeat(positions, n_entries)
        )


class _TokenIndex:
    """Inverted index from every token in the tile to the sets that contain it."""

    def __init__(self, members: Sequence[TileMember]):
        tokens = np.concatenate([member.tokens for member in members])
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._n_members = len(members)
        self._members = np.repeat(
            np.arange(len(members)), [len(member.tokens) for member in members]
        )[order]

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        return np.bincount(self._find(tokens)[0], minlength=self._n_members)

    def first_shared(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each set, return the first of the given positions whose token it contains."""
        members, n_postings = self._find(tokens[positions])
        return _min_position_per_member(
            self._n_members, members, np.repeat(positions, n_postings)
        )

    def _find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._tokens, tokens)
        n_postings = np.searchsorted(self._tokens, tokens, "right") - starts
        return self._members[concat_ranges(starts, n_postings)], n_postings
