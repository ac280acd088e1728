"""An R-tree over the count vectors of sets, used to find candidate pairs for a Jaccard similarity threshold.

Elements are hashed into groups, and each set is represented as a point: its vector of counts per group. Two sets
share at most the smaller count in each group, so the sum of the element-wise minima is an upper bound on their
overlap. Computed against a bounding box's upper corner, it bounds the overlap with every set in the box. Large counts
discriminate poorly, so larger sets use more groups, and a pair is compared at the resolution of its smaller set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.text import texts_to_bytes, bytes_to_texts

_MIN_GROUPS = 256
_ELEMENTS_PER_GROUP = 10
_MAX_COUNT = 255
_FAN_OUT = 8
_COUNTS_PER_STEP = 2 << 20


@dataclass(frozen=True)
class Points:
    """The `cell`, `size` and per-group `counts` (possibly capped) of sets. Only sets in the same cell are paired."""

    cell: np.ndarray
    size: np.ndarray
    counts: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Points":
        return Points(self.cell[indices], self.size[indices], self.counts[indices])


@dataclass(frozen=True)
class _Boxes:
    first_cell: np.ndarray
    last_cell: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    most_counts: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.first_cell), _FAN_OUT)
        min_cell, min_size = (
            np.minimum.reduceat(lower, starts)
            for lower in (self.first_cell, self.least_size)
        )
        max_cell, max_size = (
            np.maximum.reduceat(upper, starts)
            for upper in (self.last_cell, self.most_size)
        )
        padded = np.pad(
            self.most_counts, [(0, -len(self.first_cell) % _FAN_OUT), (0, 0)]
        )
        max_counts = padded.reshape(len(starts), _FAN_OUT, -1).max(axis=1)
        return _Boxes(min_cell, max_cell, min_size, max_size, max_counts)


class CountRTree:
    """An R-tree bulk-loaded bottom-up from points sorted by cell, size and leading counts."""

    def __init__(self, points: Points):
        self._order = np.lexsort((*points.counts.T[:3], points.size, points.cell))
        leaves = points[self._order]
        self._levels = [
            _Boxes(leaves.cell, leaves.cell, leaves.size, leaves.size, leaves.counts)
        ]
        while len(self._levels[-1].first_cell) > 1:
            self._levels.append(self._levels[-1].parents())

    def search(
        self, probes: Points, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate pairs in bounded batches of (probe index, point index, similarity upper bound)."""
        overflow = probes.size - probes.counts.sum(axis=1, dtype=np.int64)
        pairs_per_batch = max(1, _COUNTS_PER_STEP // probes.counts.shape[1])
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(probes.cell)),
                np.zeros(len(probes.cell), np.int64),
            )
        ]
        while stack:
            level, probe, box = stack.pop()
            boxes = self._levels[level]
            probe, box = (
                indices[box < len(boxes.first_cell)] for indices in (probe, box)
            )
            in_range = (boxes.first_cell[box] <= probes.cell[probe]) & (
                probes.cell[probe] <= boxes.last_cell[box]
            )
            probe, box = probe[in_range], box[in_range]
            summed_minima = np.minimum(
                probes.counts[probe], boxes.most_counts[box]
            ).sum(axis=1, dtype=np.uint32)
            max_overlap = np.minimum(
                summed_minima + overflow[probe], boxes.most_size[box]
            )
            min_union = probes.size[probe] + np.maximum(
                boxes.least_size[box] - max_overlap, 0
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            probe, box = probe[is_candidate], box[is_candidate]
            if level == 0:
                yield probe, self._order[box], (max_overlap / min_union)[is_candidate]
                continue
            probe, box = (
                np.repeat(probe, _FAN_OUT),
                (box[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel(),
            )
            for start in range(0, len(box), pairs_per_batch):
                batch_slice = slice(start, start + pairs_per_batch)
                stack.append((level - 1, probe[batch_slice], box[batch_slice]))


def _num_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each set's group count: a power of two, so summing a count vector's halves gives the next coarser one."""
    return 1 << np.ceil(
        np.log2(np.maximum(sizes / _ELEMENTS_PER_GROUP, _MIN_GROUPS))
    ).astype(np.int64)


def count_vectors(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return per-group counts, one byte each, for sets stored as consecutive runs of `hashes`."""
    num_groups = _num_groups(sizes)
    offsets = lengths_to_offsets(num_groups)
    group_indices = np.repeat(offsets[:-1], sizes) + (
        hashes & np.repeat(num_groups - 1, sizes)
    )
    counts = np.minimum(np.bincount(group_indices, minlength=offsets[-1]), _MAX_COUNT)
    return bytes_to_texts(counts.astype(np.uint8), offsets, pa.binary())


def _coarsen_counts(
    vectors: pa.ChunkedArray, widths: np.ndarray, num_groups: int
) -> np.ndarray:
    counts = np.empty((len(vectors), num_groups), np.uint8)
    for width in np.unique(widths):
        blocks = texts_to_bytes(vectors.filter(widths == width))[0].reshape(
            -1, width // num_groups, num_groups
        )
        counts[widths == width] = np.minimum(
            blocks.sum(axis=1, dtype=np.uint32), _MAX_COUNT
        )
    return counts


def find_candidate_pairs(
    table: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run `CountRTree.search` for the `probes` rows against the `indexed` rows, using `cell`, `size` and `counts`."""
    cell, size, is_probe, is_indexed = (
        table[name].to_numpy() for name in ("cell", "size", "probes", "indexed")
    )
    widths = _num_groups(size)
    min_widths = _num_groups(size * threshold.numerator // threshold.denominator)
    for width in np.unique(widths):
        rows = np.flatnonzero((min_widths <= width) & (width <= widths))
        points = Points(
            cell[rows],
            size[rows],
            _coarsen_counts(table["counts"].take(rows), widths[rows], width),
        )
        probes = np.flatnonzero(is_probe[rows])
        indexed = np.flatnonzero(is_indexed[rows])
        for probe, point, upper_bound in CountRTree(points[indexed]).search(
            points[probes], threshold
        ):
            left = rows[probes[probe]]
            right = rows[indexed[point]]
            matches_width = np.minimum(widths[left], widths[right]) == width
            yield left[matches_width], right[matches_width], upper_bound[matches_width]
