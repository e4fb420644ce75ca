"""Parse HTML into a simplified DOM tree of containers whose leaves are runs of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Any, NamedTuple, TypeVar

T = TypeVar("T")

# HTML elements by their role in the tree. All others are inline and only contribute their text.
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "main menu nav ol section table td th tr ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, and words in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adslot advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup related replies reply respond share sidebar social subscribe toolbar widget".split()
)

# Modifier classes describe an element's topic or state, not its role in the page.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)[-_]\S*")

# Visible captions that identify a container as boilerplate.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|share this"
    r"|advertisement|sponsored|anzeige|publicité|publicidad)(?: \(\d+\))?:?",
    re.IGNORECASE,
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")


class Block(NamedTuple):
    """A paragraph, heading or list item, with its whitespace collapsed."""

    text: str
    chars: int
    link_chars: int
    is_headline: bool

    @property
    def is_furniture_caption(self) -> bool:
        """Whether the whole text is a boilerplate caption like "Advertisement" or "3 comments"."""
        return bool(_BOILERPLATE_CAPTION_PATTERN.fullmatch(self.text))


@dataclass(eq=False)
class Node:
    """A container with ``children``, or an untagged leaf with consecutive text ``blocks``.

    Attributes:
        names: The words in its class, id and role. Numbers are excluded as they may vary by page.
        style: The raw class attribute.
    """

    tag: str = ""
    names: frozenset[str] = frozenset()
    style: str = ""
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, frozenset[str]]:
        """The key that must match for two nodes to be aligned."""
        return self.tag, self.names

    @property
    def is_marked_furniture(self) -> bool:
        """Whether the tag, class, id or role marks this node as boilerplate, like a menu or ad."""
        return self.tag in _BOILERPLATE_TAGS or not self.names.isdisjoint(
            _BOILERPLATE_WORDS
        )

    @property
    def is_captioned_furniture(self) -> bool:
        """Whether this container starts with a boilerplate caption such as "Advertisement"."""
        leading_blocks = self.children[0].blocks[:1] if self.children else []
        is_section_like = self.tag in ("div", "section", "details")
        return is_section_like and any(
            block.is_furniture_caption for block in leading_blocks
        )

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def run_trampoline(generator: Generator[Generator, Any, T]) -> T:
    """Run a generator that yields recursive calls and receives their results, to any depth."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


def parse_html(html: str) -> Node:
    """Parse any string into a node tree, tolerating unclosed and unmatched tags."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html))
    builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        # Stack of open elements, each with the node that receives its text, or None if skipped.
        self._open: list[tuple[str, Node | None]] = [("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._title = ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._open[-1][0] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_last()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        raw_names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = frozenset(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", raw_names)),
            )
        )
        node = Node(tag, names, attributes.get("class") or "")
        container = self._open[-1][1]
        if tag == "a":
            self._in_link = "href" in attributes
        if (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            container = None
        elif tag not in _BLOCK_TAGS:
            if container and node.names.isdisjoint(_ADVERT_WORDS):
                return
            container = None
        elif container and (tag in _CONTAINER_TAGS or node.is_marked_furniture):
            container.children.append(node)
            container = node
        self._open.append((tag, container))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _CONTAINER_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._text.append(data)
            self._link_chars += len(data) if self._in_link else 0
        elif self._open[-1][0] == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush buffered text to the innermost container, unless its content is skipped."""
        container = self._open[-1][1]
        if not (container and self._text):
            return
        if text := " ".join("".join(self._text).split()):
            if not container.children or container.children[-1].tag:
                container.children.append(Node())
            tag = self._open[-1][0]
            is_headline = (
                tag == "h1" or tag in ("h2", "h3") and self._title.startswith(text)
            )
            block = Block(
                text, len(text), min(self._link_chars, len(text)), is_headline
            )
            container.children[-1].blocks.append(block)
        self._text, self._link_chars = [], 0

    def _close_last(self) -> str:
        if self._open[-1][0] in _BLOCK_TAGS:
            self.end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag
