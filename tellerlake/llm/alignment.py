"""Align a page's DOM with a tree of template slots using Simple Tree Matching (Yang, 1991).

The matching preserves sibling order and parent-child relationships, and has maximum weight for any
number of children. To keep long sibling lists cheap, children that are guaranteed to have the same
weight against a slot are scored only once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from tellerlake.llm.dom import Block, Node, run_trampoline

_STYLE_WEIGHT = 4
_PLACEHOLDER_BLOCK = Block("", 0, 0, False)


@dataclass(eq=False)
class Slot:
    """A template node, with page counts for each text run and block seen at that position."""

    label: tuple
    children: list[Slot] = field(default_factory=list)
    styles: set[str] = field(default_factory=set)
    runs: Counter = field(default_factory=Counter)
    blocks: Counter = field(default_factory=Counter)

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in document order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)


_Pairs = list[tuple[Slot, Node]]


def match_trees(root: Slot, page: Node) -> dict[Node, Slot]:
    """Map each matched node to its slot in a maximum-weight, one-to-one matching.

    A pair gets extra weight if the same CSS class or text was seen in the slot, which disambiguates
    similar containers. A run that only shares a block gets half the bonus of an exact match.
    """
    matcher = _TreeMatcher(root, page)
    slot_by_node = {}
    stack = [(root, page)]
    while stack:
        slot, node = stack.pop()
        slot_by_node[node] = slot
        if node.children:
            pairs, candidates, children = _match_unambiguous_children(slot, node)
            stack += pairs
            if candidates and children:
                stack += run_trampoline(matcher.best_pairs(candidates, children))[1]
    return slot_by_node


class _TreeMatcher:
    def __init__(self, root: Slot, page: Node) -> None:
        self._root, self._page = root, page
        self._weights: dict[tuple[Slot, Node], int] = {}

    def best_pairs(self, candidates: list[Slot], children: list[Node]) -> Generator:
        """Return the total weight and pairs of the optimal matching of two sibling lists."""
        shapes = {}
        variants = defaultdict(list)
        variants_by_block = defaultdict(set)
        shape_ids = np.empty(len(children), np.intp)
        for n, child in enumerate(children):
            shape, variant = self._stand_ins[child]
            shape_ids[n] = shapes.setdefault(shape, len(shapes))
            variants[variant].append(n)
        child_indices = {
            v: np.array(indices) for v, indices in variants.items() if v not in shapes
        }
        for variant in child_indices:
            for run in variant.walk():
                for block in run.blocks:
                    variants_by_block[block].add(variant)

        # Dynamic programming: best[n] is the maximum weight for the slots so far and the first n
        # children. For traceback, each slot stores two bits per child: whether the child increases
        # the weight, and whether the slot does.
        best = np.zeros(len(children) + 1, np.int64)
        traceback = []
        for candidate in candidates:
            shape_weights = []
            for shape in shapes:
                same_label = candidate.label == shape.label
                shape_weights.append(
                    (yield self._weight(candidate, shape)) if same_label else 0
                )
            weights = np.array(shape_weights)[shape_ids]
            blocks = (
                (b for slot in candidate.walk() for b in slot.blocks)
                if variants_by_block
                else ()
            )
            for variant in {
                v for block in blocks for v in variants_by_block.get(block, ())
            }:
                if candidate.label == variant.label:
                    weights[child_indices[variant]] = yield self._weight(
                        candidate, variant
                    )
            row = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights))
            slot_mask = row > best[1:]
            best[1:] = row
            traceback.append(
                np.packbits((row > best[:-1], slot_mask), axis=1, bitorder="little")
            )

        pairs, n = [], len(children)
        for candidate, masks in zip(reversed(candidates), reversed(traceback)):
            child_mask, slot_mask = (
                int.from_bytes(mask.tobytes(), "little") for mask in masks
            )
            n = (child_mask & ((1 << n) - 1)).bit_length()
            if n and slot_mask >> (n - 1) & 1:
                n -= 1
                pairs.append((candidate, children[n]))
        return int(best[-1]), pairs

    def _weight(self, slot: Slot, node: Node) -> Generator:
        if (slot, node) in self._weights:
            return self._weights[slot, node]
        same_style = bool(node.style) and node.style in slot.styles
        weight = 2 * (1 + _STYLE_WEIGHT * same_style)
        if not slot.blocks.keys().isdisjoint(node.blocks):
            weight += 1 + (tuple(node.blocks) in slot.runs)
        if node.children:
            pairs, candidates, children = _match_unambiguous_children(slot, node)
            for pair in pairs:
                weight += yield self._weight(*pair)
            if candidates and children:
                weight += (yield self.best_pairs(candidates, children))[0]
                self._weights[slot, node] = weight
        return weight

    @cached_property
    def _stand_ins(self) -> dict[Node, tuple[Node, Node]]:
        """Map each node to its canonical shape (no text) and variant (template text only)."""
        template_blocks = {block for slot in self._root.walk() for block in slot.blocks}
        interned, canonical = {}, {}

        def intern_node(node: Node, children: list[Node], blocks: list) -> Node:
            key = node.label, node.style, tuple(children), tuple(blocks)
            if key not in interned:
                interned[key] = Node(node.tag, node.names, node.style, children, blocks)
            return interned[key]

        for node in reversed(list(self._page.walk())):
            blocks = [block for block in node.blocks if block in template_blocks]
            if 0 < len(blocks) < len(node.blocks):
                blocks.append(_PLACEHOLDER_BLOCK)
            shape = intern_node(
                node, [canonical[child][0] for child in node.children], []
            )
            variant = intern_node(
                node, [canonical[child][1] for child in node.children], blocks
            )
            canonical[shape] = shape, shape
            canonical[node] = canonical[variant] = shape, variant
        return canonical


def _match_unambiguous_children(
    slot: Slot, node: Node
) -> tuple[_Pairs, list[Slot], list[Node]]:
    """Return the child pairs that are guaranteed optimal, plus the remaining slots and nodes."""
    common_labels = {c.label for c in slot.children} & {c.label for c in node.children}
    candidates = [child for child in slot.children if child.label in common_labels]
    children = [child for child in node.children if child.label in common_labels]
    if len(candidates) == len(children) == len(common_labels):
        pairs = list(zip(candidates, children))
        if all(candidate.label == child.label for candidate, child in pairs):
            return pairs, [], []
    pairs = []
    for _ in ("front", "back"):
        candidates.reverse()
        children.reverse()
        while (
            candidates and children and _is_perfect_match(candidates[-1], children[-1])
        ):
            pairs.append((candidates.pop(), children.pop()))
    return pairs, candidates, children


def _is_perfect_match(candidate: Slot, child: Node) -> bool:
    """Check that neither the slot nor the node could get a higher weight from another match."""
    return all(
        slot.label == node.label
        and len(slot.children) == len(node.children)
        and (node.style in slot.styles if node.style else not any(slot.styles))
        and (tuple(node.blocks) in slot.runs if node.blocks else not slot.runs)
        for slot, node in zip(candidate.walk(), child.walk())
    )
