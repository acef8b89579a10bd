"""Deep-shallow sorting of strings, with the length of the prefix that neighbours share.

Strings are first sorted by multikey quicksort, a few bytes at a time, to a shallow depth. Strings
that still tie there have long common prefixes, on which quicksort would read the same bytes again
and again; each such group goes into a blind trie, which compares a new string with one leaf only.
"""

from __future__ import annotations

SHALLOW = 32
_STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differs = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differs.bit_length() + 7) // 8


def _quicksort(strings: list[bytes], items: list[int], depth: int) -> list[list[int]]:
    """Groups of ``items`` in order; those in a group agree on their first ``SHALLOW`` bytes."""
    out, todo = [], [(items, depth)]
    while todo:
        items, depth = todo.pop()
        if len(items) < 2 or depth >= SHALLOW:
            if items:
                out.append(items)
            continue
        pivot = strings[items[len(items) // 2]][depth : depth + _STEP]
        less, same, more = [], [], []
        for i in items:
            part = strings[i][depth : depth + _STEP]
            (less if part < pivot else same if part == pivot else more).append(i)
        todo += [(more, depth), (same, depth + _STEP if len(pivot) == _STEP else SHALLOW), (less, depth)]
    return out


class _Branch:
    __slots__ = ("depth", "next")

    def __init__(self, depth: int):
        self.depth, self.next = depth, {}


def _trie_order(strings: list[bytes], items: list[int]) -> tuple[list[int], list[int]]:
    """``items`` in order, and for each the prefix it shares with the one before it (the first: 0)."""

    def symbol(s, depth):
        return s[depth] if depth < len(s) else -1

    root: _Branch | list[int] = [items[0]]
    for i in items[1:]:
        s, node, path = strings[i], root, []
        while isinstance(node, _Branch):  # blind: the bytes between branches are not looked at
            path.append(node)
            node = node.next.get(symbol(s, node.depth)) or next(iter(node.next.values()))
        leaf = strings[node[0]]
        shared = common_prefix(s, leaf)
        if shared == len(s) == len(leaf):
            node.append(i)
            continue
        above = [b for b in path if b.depth < shared]
        at = path[len(above)] if len(above) < len(path) else node
        if isinstance(at, _Branch) and at.depth == shared:
            at.next[symbol(s, shared)] = [i]
            continue
        split = _Branch(shared)
        split.next = {symbol(leaf, shared): at, symbol(s, shared): [i]}
        if above:
            above[-1].next[symbol(s, above[-1].depth)] = split
        else:
            root = split
    order, shares, todo = [], [], [(root, 0)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, _Branch):
            first, *rest = sorted(node.next)
            todo += [(node.next[c], node.depth) for c in reversed(rest)]
            todo.append((node.next[first], shared))
        else:
            order += node
            shares += [shared] + [len(strings[node[0]])] * (len(node) - 1)
    return order, shares


def sort_strings(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of ``strings``, and for each place the prefix shared with the place before (the first: 0)."""
    order: list[int] = []
    shares: list[int] = []
    for group in _quicksort(strings, list(range(len(strings))), 0):
        items, own = _trie_order(strings, group) if len(group) > 1 else (group, [0])
        if order:
            own[0] = common_prefix(strings[order[-1]], strings[items[0]])
        order += items
        shares += own
    return order, shares
