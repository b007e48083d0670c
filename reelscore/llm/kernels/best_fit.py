"""Best-fit decreasing bin packing with variable bin sizes."""

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np


def pack_bins(sizes: np.ndarray, costs: Mapping[int, float]) -> dict[str, np.ndarray]:
    """Pack items and return each one's ``bin``, ``bin_offset`` and final bin ``capacity``.

    ``sizes`` must be in descending order, and ``costs`` maps each allowed capacity to its cost.
    Each item goes into the bin that leaves the least free space, with ties going to the oldest bin.
    If no bin fits, a new one is opened with the lowest cost per remaining token it can hold.
    Finally, each bin is resized to the cheapest capacity that fits its contents.
    """
    bins, offsets, loads, open_bins = [], [], [], []
    remaining_tokens = int(sizes.sum())
    for size in sizes.tolist():
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = _cheapest_capacity(costs, size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = np.array([_cheapest_capacity(costs, load, load) for load in loads])
    return {
        "bin": np.array(bins),
        "bin_offset": np.array(offsets),
        "capacity": capacities[bins],
    }


def _cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, n_tokens: int
) -> int:
    """Return the capacity >= ``min_capacity`` with the lowest cost per token (smallest on ties)."""
    candidates = (capacity for capacity in costs if capacity >= min_capacity)
    return min(
        candidates,
        key=lambda capacity: (costs[capacity] / min(capacity, n_tokens), capacity),
    )
