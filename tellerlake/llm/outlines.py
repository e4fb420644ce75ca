"""Compact DOM tree serialization with hashed text, for reuse across pipeline stages."""

from __future__ import annotations

import json
from base64 import b64encode
from collections import Counter
from hashlib import blake2b

from tellerlake.llm.alignment import Slot, match_trees
from tellerlake.llm.dom import Block, Node
from tellerlake.llm.wrappers import Wrapper


def digest(text: str) -> int:
    """Return a signed 64-bit hash of the text that is stable across processes."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def hash_block_texts(tree: Node) -> None:
    """Hash each block's text in place, except for captions, whose wording is still needed."""
    for node in tree.walk():
        for i, block in enumerate(node.blocks):
            if not block.is_furniture_caption:
                text_hash = b64encode(
                    blake2b(block.text.encode(), digest_size=8).digest()
                ).decode()
                node.blocks[i] = Block(text_hash, *block[1:])


def serialize_tree(tree: Node) -> str:
    """Serialize a tree as a flat JSON array of nodes."""
    nodes = [
        (n.tag, sorted(n.names), n.style, len(n.children), n.blocks)
        for n in tree.walk()
    ]
    return json.dumps(nodes, separators=(",", ":"))


def unpack(outline: str) -> Node:
    """Deserialize a tree from the output of :func:`serialize_tree`."""
    stack: list[Node] = []
    for tag, names, style, num_children, blocks in reversed(json.loads(outline)):
        children = [stack.pop() for _ in range(num_children)]
        stack.append(
            Node(tag, frozenset(names), style, children, list(map(Block._make, blocks)))
        )
    return stack.pop()


def hash_label_paths(host: str, tree: Node) -> dict[Node, int]:
    """Hash each node's label path from the root. Only nodes with equal hashes can be aligned."""
    path_hashes = {tree: digest(host)}
    for node in tree.walk():
        for child in node.children:
            path_hashes[child] = _hash_path_segment(path_hashes[node], child.label, 0)
    return path_hashes


def text_keys(slot_id: int, run: Node) -> tuple[int, list[int]]:
    """Return the keys used to count occurrences of a run and each of its blocks in a slot."""
    block_keys = [
        digest(f"{slot_id} {block.link_chars} {block.is_headline} {block.text}")
        for block in run.blocks
    ]
    return digest(str(block_keys)), block_keys


class HostTemplate:
    """A host's page template, with slot ids that are stable across tasks."""

    def __init__(self, host: str, representative_page: Node) -> None:
        self._root = Wrapper([representative_page]).root
        self._ids: dict[Slot, int] = {self._root: digest(host)}
        for slot in self._root.walk():
            for i, child in enumerate(slot.children):
                self._ids[child] = _hash_path_segment(self._ids[slot], child.label, i)

    def slots_of(self, page: Node) -> dict[Node, int]:
        """Map nodes to slot ids, numbering unmatched nodes sequentially per parent and label."""
        slot_ids = {
            node: self._ids[slot]
            for node, slot in match_trees(self._root, page).items()
        }
        unmatched_counts: Counter[tuple] = Counter()
        for node in page.walk():
            for child in node.children:
                if child not in slot_ids:
                    unmatched_counts[node, child.label] += 1
                    slot_ids[child] = _hash_path_segment(
                        slot_ids[node],
                        child.label,
                        -unmatched_counts[node, child.label],
                    )
        return slot_ids


def _hash_path_segment(parent_hash: int, label: tuple, index: int) -> int:
    tag, names = label
    return digest(f"{parent_hash} {index} {tag} {sorted(names)}")
