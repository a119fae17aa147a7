"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom filter language models" (2007).

Each count is quantized to a level on a logarithmic scale and stored in unary: a key at level 3 is inserted
as the events (key, 0), (key, 1) and (key, 2). A lookup probes successive levels until the first miss. Most
n-grams are rare, so they need few bits and few probes. A level is never underestimated, and the
probability of overestimating it decreases geometrically with each extra level.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from searoom.llm.batches import mix64


@dataclass(frozen=True)
class LogBloom:
    """Encoding parameters for the filter. The defaults overestimate about 1% of keys by one level."""

    # Ratio between the minimum counts of consecutive levels.
    base: float = 1.5
    bits_per_event: int = 10
    # Each probe tests three bits of a single 64-bit cell, because memory access dominates the cost.
    probes: int = 2

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize each count to a level. A count of zero maps to level 0."""
        return np.searchsorted(self._lowest_counts(), counts, "right")

    def estimates(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the midpoint of its range."""
        lower_bounds = self._lowest_counts()
        midpoints = np.concatenate(
            [[0], (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2]
        )
        return midpoints.take(levels, mode="clip")

    def build(self, keys: np.ndarray, levels: np.ndarray) -> bytes:
        """Build a serialized filter sized for the given keys and levels."""
        cells = np.zeros(int(levels.sum()) * self.bits_per_event // 64 + 1, np.uint64)
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            for probe in range(self.probes):
                np.bitwise_or.at(
                    cells,
                    *_hash_to_cells_and_bits(
                        keys + (level * self.probes + probe), len(cells)
                    )
                )
        return cells.tobytes()

    def read(
        self, filter_bytes: bytes, keys: np.ndarray, extents: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up each key's level. For concatenated filters, `extents` gives its filter's cell offset and size."""
        cells = np.frombuffer(filter_bytes, np.uint64)
        levels = np.zeros(len(keys), np.uint8)
        extents = (
            np.tile(np.array([0, len(cells)], np.uint64), (len(keys), 1))
            if extents is None
            else extents
        )
        offsets, sizes = np.ascontiguousarray(extents.T)
        active, level = np.arange(len(keys)), 0
        while len(active) and level < np.iinfo(np.uint8).max:
            for probe in range(self.probes):
                indices, masks = _hash_to_cells_and_bits(
                    keys[active] + (level * self.probes + probe),
                    sizes[active],
                    offsets[active],
                )
                active = active[cells[indices] & masks == masks]
            level += 1
            levels[active] = level
        return levels

    def _lowest_counts(self) -> np.ndarray:
        return np.unique(
            np.ceil(
                self.base
                ** np.arange(math.ceil(64 / math.log2(self.base)), dtype=float)
            )
        )


def _hash_to_cells_and_bits(
    events: np.ndarray, n_cells: ArrayLike, offset: ArrayLike = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each event to one of `n_cells` cells starting at `offset`, and to a mask of up to three bits."""
    hashes = mix64(events)
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (offset + ((hashes >> 32) * n_cells >> 32)).view(np.int64), masks
