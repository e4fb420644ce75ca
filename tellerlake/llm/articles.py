"""Extract the main article from a page whose template blocks have been identified.

The article is in the slot with the most non-template text. Markup hints handle boilerplate that
varies between pages, such as ads and comments, as well as hosts with only one page.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from itertools import takewhile
from typing import NamedTuple

from tellerlake.llm.dom import Block, Node, run_trampoline
from tellerlake.llm.wrappers import text_length

_ARTICLE_TAGS = ("article", "main")
_LANDMARK_FACTOR = 4
_TEMPLATE_WEIGHT = 0.01
_MAX_LINK_SHARE = 0.8
_MIN_LEAD_CHARS = 100


class Article(NamedTuple):
    """Article blocks with (``whole``) and without (``own``) template text, plus block counts."""

    whole: list[Block]
    own: list[Block]
    n_blocks: int
    n_varying: int


class Page:
    """A page scored for article extraction using its site template.

    Attributes:
        varying: The non-template blocks of each text run, in document order.
        scores: The content score of each non-boilerplate container, based on non-template text
            length. Weight is halved per nesting level and boosted by markup hints.
    """

    def __init__(self, tree: Node, varying: dict[Node, list[Block]]) -> None:
        self.varying = varying
        self._length = self._varying_length(tree)
        self._parents: dict[Node, Node] = {}
        self.scores: dict[Node, float] = {}
        self._opening = self._opening_runs()
        articles = (node for node in tree.walk() if node.tag == "article")
        self._inside_articles = {
            node for article in articles for node in article.walk()
        }
        run_trampoline(self._score(tree, in_article=False))

    def article(self, container: Node | None) -> Article:
        """Extract the article around the container whose slot scores best across pages, if any."""
        sections = self._parts_with(container) if container else []
        runs = [run for section in sections for run in self._readable_runs(section)]
        blocks = [block for run in runs for block in run.blocks]
        varying = [block for run in runs for block in self.varying[run]]
        full, filtered = (
            self._with_headline(runs, body) for body in (blocks, varying or blocks)
        )
        return Article(full, filtered, len(blocks), len(varying))

    def _with_headline(self, runs: list[Node], blocks: list[Block]) -> list[Block]:
        """Return the blocks, prepending the nearest preceding headline if they contain none.

        A linked headline outside an ``<article>`` is assumed to be the site name and is skipped.
        """
        headlines = []
        if runs and not any(block.is_headline for block in blocks):
            for run in takewhile(lambda run: run is not runs[0], self.varying):
                candidates = (block for block in self.varying[run] if block.is_headline)
                headlines += [
                    b
                    for b in candidates
                    if run in self._inside_articles or not b.link_chars
                ]
        return headlines[-1:] + blocks

    def _opening_runs(self) -> set[Node]:
        """Return the runs containing a headline or the first paragraph-length text after one."""
        opening_runs, expects_lead = set(), False
        for run, blocks in self.varying.items():
            has_lead = (
                text_length(b for b in blocks if not b.is_headline) >= _MIN_LEAD_CHARS
            )
            if any(block.is_headline for block in blocks) or expects_lead and has_lead:
                opening_runs.add(run)
                expects_lead = blocks[-1].is_headline
        return opening_runs

    def _score(self, node: Node, in_article: bool) -> Generator:
        in_article = in_article or node.tag in _ARTICLE_TAGS
        weight, has_opening_run = 0.0, False
        for child in node.children:
            if child.blocks:
                weight += text_length(self.varying[child])
                weight += _TEMPLATE_WEIGHT * text_length(child.blocks)
                has_opening_run |= child in self._opening
            elif not self._is_furniture(child) and not self._is_reply(child, node):
                self._parents[child] = node
                weight += (yield self._score(child, in_article)) / 2
        if weight:
            self.scores[node] = weight * _LANDMARK_FACTOR ** (
                in_article + has_opening_run
            )
        return weight

    def _varying_length(self, node: Node) -> int:
        return sum(text_length(self.varying[run]) for run in node.walk() if run.blocks)

    def _is_furniture(self, node: Node) -> bool:
        """Detect boilerplate from markup or captions, exempting nodes that contain the article."""
        if node.is_marked_furniture:
            return not self._wraps_article(node)
        if not node.is_captioned_furniture:
            return False
        if self._opening:
            return self._opening.isdisjoint(node.walk())
        return 2 * self._varying_length(node) < self._length

    def _wraps_article(self, node: Node) -> bool:
        """Distinguish a page-level layout wrapper, e.g. ``sidebar-left``, from a real sidebar."""
        _, *descendants = subtree = list(node.walk())
        tags = {n.tag for n in subtree}
        length = self._varying_length(node)
        if "main" in tags:
            return True
        if any(block.is_headline for run in descendants for block in run.blocks):
            return "article" in tags or 2 * length > self._length
        is_wrapper = node.tag in ("div", "form") and any(
            n.is_marked_furniture for n in descendants
        )
        return is_wrapper and 0 < length == self._length

    def _is_reply(self, node: Node, parent: Node) -> bool:
        """Check for a nested article with no headline or lead: by HTML convention, a comment."""
        is_nested = node.tag == "article" and self._article_around(parent) is not None
        return is_nested and self._opening.isdisjoint(node.walk())

    def _article_around(self, node: Node | None) -> Node | None:
        while node and node.tag != "article":
            node = self._parents.get(node)
        return node

    def _parts_with(self, node: Node) -> list[Node]:
        """Expand a container to its enclosing article, or siblings of the same label and style."""
        if article := self._article_around(node):
            return [article]
        if node.style or node.tag == "section":
            siblings = (
                child
                for child in self._parents[node].children
                if child in self._parents
            )
            return [
                s for s in siblings if (s.label, s.style) == (node.label, node.style)
            ]
        return [node]

    def _readable_runs(self, section: Node) -> Iterator[Node]:
        stack = section.children[::-1]
        link_lists = _find_link_lists(section)
        while stack:
            node = stack.pop()
            if node.blocks:
                yield node
            elif node in self._parents and node not in link_lists:
                stack += reversed(node.children)


def _find_link_lists(section: Node) -> set[Node]:
    """Return the nodes with high link density, excluding table cells."""
    links, chars = {}, {}
    for node in reversed(list(section.walk())):
        links[node] = sum(map(links.get, node.children)) + sum(
            b.link_chars for b in node.blocks
        )
        chars[node] = sum(map(chars.get, node.children)) + sum(
            b.chars for b in node.blocks
        )
    candidates = (node for node in links if node.tag not in ("td", "th"))
    return {node for node in candidates if links[node] > _MAX_LINK_SHARE * chars[node]}
