"""A compressed prefix tree of ordered sets for Jaccard similarity search.

Each set is an integer bitset whose most significant bit is the first element in the global order.
Sets with a common prefix share a path, and each node splits its sets on whether they contain the
next element. A search computes the overlap along each edge once for all sets below it, and prunes
a subtree as soon as the remaining elements cannot reach the threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A bitset of the elements other sets may share, the full set size, and the cluster label."""

    bits: int
    size: int
    label: int


@dataclass(slots=True)
class _Node:
    """A node for the sets in ``[start, stop)``, whose bits are identical from ``cut`` upwards."""

    start: int
    stop: int
    cut: int
    edge: int
    depth: int
    most_remaining: int
    least_unshared: int
    least_size: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A prefix tree over a collection of sets, stored in ``sets`` in leaf order."""

    def __init__(self, sets: Iterable[OrderedSet], threshold: Fraction) -> None:
        self.sets = sorted(sets)
        self._ratio = threshold.as_integer_ratio()
        sizes = [member.size for member in self.sets]
        bit_counts = [member.bits.bit_count() for member in self.sets]
        unshared_counts = [size - count for size, count in zip(sizes, bit_counts)]
        split_bits = [
            (left.bits ^ right.bits).bit_length() for left, right in pairwise(self.sets)
        ]

        self._roots: list[_Node] = []
        stack = [
            (0, len(sizes), last.bits.bit_length(), self._roots)
            for last in self.sets[-1:]
        ]
        while stack:
            start, stop, parent_split_bit, siblings = stack.pop()
            split_bit = max(split_bits[start : stop - 1], default=0)
            prefix = self.sets[start].bits >> split_bit
            edge = prefix & ((1 << parent_split_bit - split_bit) - 1)
            depth = prefix.bit_count()
            bounds = max(bit_counts[start:stop]) - depth, min(
                unshared_counts[start:stop]
            )
            node = _Node(
                start, stop, split_bit, edge, depth, *bounds, min(sizes[start:stop])
            )
            siblings.append(node)
            if split_bit:
                mid = split_bits.index(split_bit, start) + 1
                stack += [
                    (start, mid, split_bit, node.children),
                    (mid, stop, split_bit, node.children),
                ]

    def matches(
        self,
        probe: OrderedSet,
        should_skip: Callable[[int, int], bool] = lambda start, stop: False,
    ) -> Iterator[OrderedSet]:
        """Yield the sets similar to ``probe``, excluding leaf ranges where ``should_skip`` is true."""
        numerator, denominator = self._ratio
        probe_bit_count = probe.bits.bit_count()
        stack = [(root, 0) for root in self._roots]
        while stack:
            node, overlap = stack.pop()
            if should_skip(node.start, node.stop):
                continue
            probe_prefix = probe.bits >> node.cut
            overlap += (probe_prefix & node.edge).bit_count()
            max_overlap = overlap + min(
                probe_bit_count - probe_prefix.bit_count(), node.most_remaining
            )
            min_unmatched = max(
                node.depth - overlap + node.least_unshared,
                node.least_size - max_overlap,
            )
            if max_overlap * denominator < (probe.size + min_unmatched) * numerator:
                continue
            stack += [(child, overlap) for child in node.children]
            if not node.children:
                for candidate in self.sets[node.start : node.stop]:
                    if (
                        overlap * denominator
                        >= (probe.size + candidate.size - overlap) * numerator
                    ):
                        yield candidate


def merge_clusters(
    stored_sets: Iterable[OrderedSet], probes: Iterable[OrderedSet], threshold: Fraction
) -> dict[int, int]:
    """Merge clusters of similar sets and map each non-root label to its cluster's minimum label.

    Uses union-find and skips subtrees that are already entirely in the probe's cluster, so a group
    of n near-duplicates takes roughly O(n) steps instead of O(n^2).
    """
    tree = PrefixTree(stored_sets, threshold)
    labels = [member.label for member in tree.sets]
    parents: dict[int, int] = {}
    run_ends = list(range(1, len(labels) + 1))

    def find(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = parents.get(parent, parent)
            label = parent
        return label

    def all_in_probe_cluster(start: int, stop: int) -> bool:
        if find(labels[start]) != probe_root:
            return False
        while run_ends[start] < stop and find(labels[run_ends[start]]) == probe_root:
            run_ends[start] = run_ends[run_ends[start]]
        return run_ends[start] >= stop

    for probe in probes:
        probe_root = find(probe.label)
        for match in tree.matches(probe, all_in_probe_cluster):
            if (match_root := find(match.label)) != probe_root:
                parents[max(probe_root, match_root)] = min(probe_root, match_root)
                probe_root = min(probe_root, match_root)
    return {label: find(label) for label in parents}
