"""Wrapper induction: infer a site's page template by aligning the DOM trees of its pages.

Pages are merged incrementally into a tree of slots using simple tree matching (Yang, 1991), with
insertion of unmatched nodes (Zhai and Liu, 2005). Each slot counts the texts aligned to it. Text
that is constant across pages is template; text that varies is content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

from tellerlake.llm.alignment import Slot, match_trees
from tellerlake.llm.dom import Block, Node

# A single block within varying text needs more evidence to count as template than a constant run.
BLOCK_PAGES, BLOCK_SHARE = 4, 0.8


class Wrapper:
    """The template shared by a set of pages, with a mapping from their nodes to its slots."""

    def __init__(self, pages: Iterable[Node]) -> None:
        self.slots: dict[Node, Slot] = {}
        self.root, seen = Slot(Node("body").label), set()
        for page in pages:
            self._merge(page)
            runs = [
                (self.slots[node], tuple(node.blocks))
                for node in page.walk()
                if node.blocks
            ]
            # Deduplicate by longest run, so copies of an article aren't mistaken for template.
            longest_run = max((run for _, run in runs), key=text_length, default=None)
            if longest_run not in seen:
                seen.add(longest_run)
                for slot, run in runs:
                    slot.runs[run] += 1
                    slot.blocks.update(set(run))

    def varying_blocks(self, node: Node) -> list[Block]:
        """Return the node's blocks that are not part of the template."""
        slot = self.slots[node]
        n_pages = slot.runs.total()
        n_recurring = sum(count for count in slot.runs.values() if count > 1)
        if slot.runs[tuple(node.blocks)] > 1 and 2 * n_recurring > n_pages:
            return []
        template_threshold = max(BLOCK_PAGES, BLOCK_SHARE * n_pages)
        return [
            block for block in node.blocks if slot.blocks[block] < template_threshold
        ]

    def typical_page(self) -> Node:
        """Build a page with the most common class and the best-supported run in every slot.

        It represents these pages when their template is merged with others.
        """
        style_counts, run_counts, block_counts = (
            defaultdict(Counter) for _ in range(3)
        )
        for node, slot in self.slots.items():
            style_counts[slot][node.style] += 1
            if node.blocks:
                run_counts[slot][tuple(node.blocks)] += 1
                block_counts[slot].update(set(node.blocks))

        def select_typical_run(slot: Slot) -> list[Block]:
            def get_support(run: tuple) -> tuple[int, int]:
                return max(map(block_counts[slot].get, run)), run_counts[slot][run]

            return list(max(run_counts[slot], key=get_support, default=()))

        nodes: dict[Slot, Node] = {}
        for slot in reversed(list(self.root.walk())):
            children = [nodes[child] for child in slot.children]
            style = max(style_counts[slot], key=style_counts[slot].get)
            nodes[slot] = Node(*slot.label, style, children, select_typical_run(slot))
        return nodes[self.root]

    def _merge(self, page: Node) -> None:
        """Assign each node to a distinct slot, inserting new slots in order for unmatched nodes.

        A slot therefore has at most one run per page, so its run counts sum to its page count.
        """
        self.slots |= match_trees(self.root, page)
        for node in page.walk():
            slot, position = self.slots[node], 0
            slot.styles.add(node.style)
            for child in node.children:
                if child in self.slots:
                    position = slot.children.index(self.slots[child], position)
                else:
                    self.slots[child] = Slot(child.label)
                    slot.children.insert(position, self.slots[child])
                position += 1


def text_length(blocks: Iterable[Block]) -> int:
    """Count the characters outside links."""
    return sum(block.chars - block.link_chars for block in blocks)
