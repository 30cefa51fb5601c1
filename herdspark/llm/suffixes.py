"""Suffix arrays by linear grouping (after Baier), for sequences of whole numbers.

Suffixes that begin with the same number form a group. Groups are taken from the greatest to the smallest;
each one lengthens the beginnings of the suffixes that come just before its members, which leave their
groups for greater ones. In the end a group holds the suffixes with the same Lyndon prefix (the longest
beginning that is smaller than each of its own endings), and the order within each follows from suffixes
that are already in place. Nothing is renamed, compared as a whole or sorted again in a smaller problem.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(values: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """For each suffix its group, where its Lyndon prefix ends and the previous smaller suffix (-1: none);
    for each group how many suffixes are smaller than all of its own."""
    n = len(values)
    by_value = np.argsort(values, kind="stable")
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(values[by_value])) + 1, [n])).tolist()
    by_value = by_value.tolist()
    members = [by_value[a:b] for a, b in zip(cuts, cuts[1:])]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    size, first, place = [len(own) for own in members], [0] * len(members), n
    ends = list(range(1, n + 1))
    waiting = list(range(n)) + [-1]  # the nearest suffix from here to the left whose group is still to come
    previous = [-1] * n
    current = len(members) - 1
    while current >= 0:
        own = members[current]
        if len(own) > size[current]:  # some have left
            own = [i for i in own if group[i] == current]
        place -= len(own)
        first[current] = place
        for i in own:
            waiting[i] = i - 1
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while waiting[j] != j:
                waiting[j] = j = waiting[waiting[j]]
            previous[i] = waiting[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if times:
            length = ends[own[0]] - own[0]
            moved: dict[tuple[int, int], list[int]] = {}
            for j, k in times.items():
                ends[j] += k * length
                moved.setdefault((k, group[j]), []).append(j)
            for k, g in sorted(moved, reverse=True) if len(moved) > 1 else moved:  # the longest end up on top
                own = moved[k, g]
                size[g] -= len(own)
                if not size[g]:  # nothing stays behind
                    size[g] = len(own)
                    continue
                new, over = len(members), above[g]
                members.append(own)
                size.append(len(own))
                first.append(0)
                below.append(g)
                above.append(over)
                above[g] = below[over] = new
                for j in own:
                    group[j] = new
        current = below[current]
    return group, ends, previous, first


def suffix_array(values: np.ndarray) -> list[int]:
    """The starts of all suffixes of ``values`` in ascending order."""
    n = len(values)
    if not n:
        return []
    group, ends, previous, free = lyndon_groups(np.asarray(values))
    order, end = [0] * n, n
    for k in range(n + 1):
        i = end - 1
        while i >= 0 and ends[i] == end:  # suffixes whose Lyndon prefix ends here hang on each other
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            i = previous[i]
        end = order[k] if k < n else 0
    return order
