"""Linear-time suffix sorting by grouping suffixes with the same Lyndon prefix.

Suffixes start in groups by their first symbol. Groups are taken from the largest to
the smallest. The members of a group extend the prefixes of the suffixes that their
previous-smaller pointers lead to, and those move into new groups right above their old
ones. One pass over the result then puts every suffix in its place within its group, in
the order of what follows its prefix. Nothing is sorted or renamed recursively.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` (integers from 0), in lexicographic order.

    A suffix comes before those that it is a prefix of.
    """
    group, previous = _lyndon_groups([*(s + 1 for s in symbols), 0])  # 0 ends the text, below all else
    return _emit(group, previous)[1:]


def _lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """The group of each suffix, named by its first place in the result, and the previous smaller suffix."""
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    group = [0] * len(text)
    members: dict[int, list[int]] = {}  # may still list suffixes that have moved on
    sizes: dict[int, int] = {}
    below = {}  # where the group that ends at a place starts
    top = 0
    for symbol in sorted(by_symbol):
        own = by_symbol[symbol]
        members[top], sizes[top] = own, len(own)
        for i in own:
            group[i] = top
        below[top + len(own)] = top
        top += len(own)
    previous = [-1] * len(text)
    while top:
        start = below[top]
        own = members.pop(start)
        if len(own) != sizes[start]:
            own = [i for i in own if group[i] == start]
        last, votes = -1, {}
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j != last:
                votes[j] = 1
                last = j
            elif j >= 0:
                votes[j] += 1
        votes.pop(-1, None)
        for times in sorted(set(votes.values()), reverse=True):  # more repeats of the prefix sort higher
            moved: dict[int, list[int]] = {}
            for j, n in votes.items():
                if n == times:
                    moved.setdefault(group[j], []).append(j)
            for old, some in moved.items():
                left = sizes[old] - len(some)
                if left:
                    new = old + left
                    below[new + len(some)], below[new] = new, old
                    members[new], sizes[new], sizes[old] = some, len(some), left
                    for j in some:
                        group[j] = new
        top = start
    return group, previous


def _emit(group: list[int], previous: list[int]) -> list[int]:
    """Place each suffix when the smaller suffix that follows its prefix is reached."""
    free, order = list(range(len(group))), [-1] * len(group)
    placed = bytearray(len(group))
    order[0] = len(group) - 1
    placed[-1] = 1
    for place in range(len(group)):
        i = order[place] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            at = group[i]
            order[free[at]] = i
            free[at] += 1
            i = previous[i]
    return order
