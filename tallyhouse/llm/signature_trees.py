"""Signature trees and dual-tree traversal for matching the token sets within one task.

A node stores the OR of its members' token bitmaps and the range of their sizes, which bound the
overlap between any two members of two nodes. Each token shared by at least two sets in the task
gets its own bit, so hash collisions cannot saturate a bitmap, and the bound is exact for two leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets


class Member(NamedTuple):
    """A set of ``size`` tokens, of which only ``tokens`` occur in any other set.

    ``group`` identifies members already known to be connected. ``reach`` is an upper bound on this
    set's overlap with any match that must be found here. ``is_host`` selects its side of the join.
    """

    group: int
    size: int
    reach: int
    tokens: np.ndarray
    is_host: bool


@dataclass(slots=True)
class _Node:
    bits: int
    smallest: int
    largest: int
    surplus: int
    members: int
    some_group: int
    is_connected: bool
    children: tuple["_Node", ...]


def surplus(reach, size, percent: int):
    """Return the scaled margin of ``reach`` over the overlap needed to match a set of equal size.

    Accepts numbers or columns. Two sets can match only if their surpluses sum to at least zero.
    """
    return (100 + percent) * reach - 2 * percent * size


def _build_bitmaps(members: Sequence[Member]) -> Iterator[int]:
    tokens = np.concatenate([member.tokens for member in members])
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    token_to_bit = np.where(token_counts > 1, np.cumsum(token_counts > 1), 0)
    width = token_to_bit.max() + 1
    offsets = lengths_to_offsets([len(member.tokens) for member in members])
    for bit_indices in np.split(token_to_bit[token_ids], offsets[1:-1]):
        flags = np.zeros(width, bool)
        flags[bit_indices] = True
        yield int.from_bytes(np.packbits(flags[1:]).tobytes())


def _build_leaf(member: Member, bitmap: int, percent: int) -> _Node:
    leaf_surplus = surplus(min(member.reach, bitmap.bit_count()), member.size, percent)
    return _Node(
        bitmap, member.size, member.size, leaf_surplus, 1, member.group, True, ()
    )


def _build_parent(left: _Node, right: _Node) -> _Node:
    return _Node(
        left.bits | right.bits,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.surplus, right.surplus),
        left.members + right.members,
        left.some_group,
        False,
        (left, right),
    )


def _build_tree(leaves: list[_Node]) -> _Node:
    """Build a balanced tree, sorting leaves by highest set bit so similar sets tend to be adjacent."""
    level = sorted(leaves, key=lambda leaf: (-leaf.bits.bit_length(), -leaf.surplus))
    while len(level) > 1:
        unpaired = level[len(level) // 2 * 2 :]
        level = [*map(_build_parent, level[::2], level[1::2]), *unpaired]
    return level[0]


def _trees(members: Sequence[Member], percent: int) -> list[_Node]:
    """Build one tree for each non-empty join side, as given by ``is_host``."""
    leaves_by_side: dict[bool, list[_Node]] = {}
    for member, bitmap in zip(members, _build_bitmaps(members)):
        leaves_by_side.setdefault(member.is_host, []).append(
            _build_leaf(member, bitmap, percent)
        )
    return [_build_tree(leaves) for leaves in leaves_by_side.values()]


def _may_link(a: _Node, b: _Node, percent: int) -> bool:
    """Return whether two nodes' maximum possible overlap meets the threshold; exact for leaves."""
    if a.surplus + b.surplus < 0:
        return False
    overlap = min((a.bits & b.bits).bit_count(), a.largest, b.largest)
    union = max(a.smallest, overlap) + max(b.smallest, overlap) - overlap
    return 100 * overlap >= percent * union


class _Traversal:
    """Merges matching groups with union-find, pruning dissimilar or already connected node pairs."""

    def __init__(self, percent: int):
        self._percent = percent
        self._parents: dict[int, int] = {}

    def _root(self, group: int) -> int:
        parents = self._parents
        while group in parents:
            parents[group] = group = parents.get(parents[group], parents[group])
        return group

    def _are_connected(self, a: _Node, b: _Node) -> bool:
        both_internally_connected = a.is_connected and b.is_connected
        return both_internally_connected and self._root(a.some_group) == self._root(
            b.some_group
        )

    def between(self, a: _Node, b: _Node) -> None:
        if self._are_connected(a, b) or not _may_link(a, b, self._percent):
            return
        if not a.children and not b.children:
            min_root, max_root = sorted(
                (self._root(a.some_group), self._root(b.some_group))
            )
            self._parents[max_root] = min_root
            return
        if (not a.is_connected, a.members) < (not b.is_connected, b.members):
            a, b = b, a
        for child in a.children:
            self.between(child, b)
        a.is_connected = a.is_connected or self._are_connected(*a.children)

    def within(self, node: _Node) -> None:
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            node.is_connected = self._are_connected(*node.children)

    def stars(self) -> list[tuple[int, int]]:
        """Return an edge from each non-root group to the smallest group id in its component."""
        return [(group, self._root(group)) for group in self._parents]


def find_spanning_edges(
    members: Sequence[Member], percent: int
) -> list[tuple[int, int]]:
    """Return group edges spanning the connected components at Jaccard similarity >= ``percent``.

    Members are compared across the two ``is_host`` sides, or self-joined if there is only one side.
    """
    trees = _trees(members, percent)
    traversal = _Traversal(percent)
    if len(trees) == 1:
        traversal.within(*trees)
    else:
        traversal.between(*trees)
    return traversal.stars()


def find_similar_pairs(
    members: Sequence[Member], percent: int
) -> Iterator[tuple[int, int]]:
    """Like :func:`find_spanning_edges`, but yield the groups of every matching member pair once."""
    trees = _trees(members, percent)
    pending = [(trees[0], trees[-1])]
    while pending:
        a, b = pending.pop()
        if not _may_link(a, b, percent):
            continue
        if a is b:
            pending += combinations_with_replacement(a.children, 2)
        elif a.children or b.children:
            pending += product(a.children or (a,), b.children or (b,))
        else:
            yield a.some_group, b.some_group
