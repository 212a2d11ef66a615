"""Linear-time, non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, CPM 2016).

A suffix's Lyndon prefix extends to the start of the next smaller suffix. Suffixes with the same Lyndon prefix form a
group, which occupies a contiguous range of the suffix array and is identified by the start index of that range.
"""

import numpy as np

NONE = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. A suffix sorts before any suffix it is a prefix of."""
    return np.array(_order_within_groups(*_build_lyndon_groups(symbols))[1:], np.int64)


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and previous smaller suffix. The empty suffix is appended as group 0.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The current group's
    prefix is final and extends that of its members' previous smaller suffixes, which move to the end of their groups.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    group_starts = 1 + np.searchsorted(symbols[symbol_order], symbols)
    group_ids = [*group_starts.tolist(), 0]
    group_sizes = np.bincount(group_starts, minlength=len(group_ids)).tolist()
    initial_order = [len(symbols), *symbol_order.tolist()]
    # Lazy deletion: a reassigned suffix stays in its old group's list and is skipped there.
    group_members = [
        count and initial_order[start : start + count]
        for start, count in enumerate(group_sizes)
    ]
    prev_smaller = [NONE] * len(group_ids)

    current_group = len(symbols)
    while current_group > 0:
        members = group_members.pop()
        if members:
            child_counts: dict[int, int] = {}
            for suffix in members:
                if group_ids[suffix] == current_group:
                    parent = suffix - 1
                    while group_ids[parent] >= current_group:
                        parent = prev_smaller[parent]
                    prev_smaller[suffix] = parent
                    if parent != NONE:
                        child_counts[parent] = child_counts.get(parent, 0) + 1
            subgroups: dict[tuple[int, int], list[int]] = {}
            for parent, count in child_counts.items():
                subgroups.setdefault((count, group_ids[parent]), []).append(parent)
            # A suffix sorts later the more times the current group's prefix repeats after its own.
            for (_, old_group), parents in sorted(subgroups.items(), reverse=True):
                group_sizes[old_group] -= len(parents)
                new_group = old_group + group_sizes[old_group]
                group_sizes[new_group], group_members[new_group] = len(parents), parents
                for parent in parents:
                    group_ids[parent] = new_group
        current_group -= 1
    return group_ids, prev_smaller


def _order_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Scan the array left to right, appending to their groups the suffixes whose Lyndon prefix ends at each entry."""
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for entry in suffix_array:
        suffix = entry - 1
        while group_id := group_ids[suffix]:
            suffix_array[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = 0
            suffix = prev_smaller[suffix]
    return suffix_array
