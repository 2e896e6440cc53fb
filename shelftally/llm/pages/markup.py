"""Parse possibly malformed HTML into a tree of block-level elements and text blocks."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from shelftally.llm.pages.wrappers import TEXT, Node, Slot, group_repeated_siblings

# A label is the tag followed by a dot and the first class or the id. This marker is appended when
# the element's tag, role, classes or id identify it as boilerplate.
BOILERPLATE_MARKER = "!"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption th address summary".split()
)
_BOILERPLATE_TAGS = frozenset(
    "head nav header footer aside menu dialog form noscript template".split()
)
_CONTAINER_TAGS = frozenset(
    "main article section div center details table tr td".split()
)
_ELEMENT_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Controls and embedded media can appear inside a block, but their text is excluded from it.
_IGNORED_TAGS = frozenset("button select svg canvas video audio object".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsored".split()
)
_BREAK_TAGS = frozenset("br hr body html fieldset legend hgroup".split())

# Keywords in classes, ids and roles that identify site boilerplate.
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    side sidebar signup social sponsor subscribe toolbar topbar""".split()
)

# Maps a start tag to (open elements it implicitly closes, ancestors that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
}

# Elements beyond this depth still split text blocks but are not added to the tree.
_MAX_DEPTH = 48

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# References this long are not valid code points, and the longest exceed Python's int parsing limit.
_LONG_NUMBER = re.compile(r"&#[0-9]{100,}")
# Matches page-specific IDs (in "post-4711" but not "col-8") and characters not allowed in labels.
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]{3,}|[0-9]{5,}|[^\w-]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(frozen=True)
class Page:
    """A parsed page: an expression tree whose slots reference text ``blocks`` by index."""

    tree: Node
    blocks: list[str]


def parse(html: str) -> Page:
    """Parse an HTML page, dropping scripts, styles, comments and elements without text."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    for text, _, closing_slash, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            builder.add_text(text)
        if tag:
            builder.add_tag(tag.lower(), bool(closing_slash), attributes)
    builder.add_text(parts[-1])
    return builder.finish()


@lru_cache(maxsize=4096)
def tag_of(label: str) -> str:
    """Return the tag name from a node label."""
    return label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> str:
    names, role, is_hidden = _parse_attributes(attributes)
    if role in ("main", "article"):
        tag = role
    # Check only an article's first class. Later ones, like "tag-social", describe topic, not role.
    names_to_check = names[:1] if tag in ("main", "article") else names
    has_boilerplate_name = tag not in HEADING_TAGS and not _words(
        [*names_to_check, role]
    ).isdisjoint(_BOILERPLATE_WORDS)
    name = "." + _SERIAL_NUMBER.sub("", names[0]) if names else ""
    return (
        tag
        + name
        + BOILERPLATE_MARKER
        * (tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_name)
    )


@lru_cache(maxsize=4096)
def _is_ignored(tag: str, attributes: str) -> bool:
    if tag not in ("a", "span", "ins", "small"):
        return tag in _IGNORED_TAGS and not attributes.endswith("/")
    names, _, is_hidden = _parse_attributes(attributes)
    return is_hidden or not _words(names).isdisjoint(_ADVERT_WORDS)


def _parse_attributes(attributes: str) -> tuple[list[str], str, bool]:
    """Return an element's classes and id, its role, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return names, values.get("role", ""), is_hidden


def _words(names: list[str]) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(" ".join(names))}


class _TreeBuilder:
    def __init__(self):
        self._tags, self._nodes = ["html"], [Node("html")]
        self._blocks: list[str] = []
        self._block_link_chars: list[int] = []
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._too_deep = 0
        self._silent_tag, self._silent_depth = "", 0

    def add_text(self, text: str) -> None:
        if self._silent_depth:
            return
        self._pending.append(
            unescape(_LONG_NUMBER.sub("&#0", text)) if "&" in text else text
        )
        if self._in_link:
            self._link_chars += len(self._pending[-1].strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
            if tag == "body":
                self._close({"head"})
        elif tag in _ELEMENT_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self._too_deep and tag in _CONTAINER_TAGS:
                self._too_deep -= 1
            else:
                self._close({tag})
        elif self._silent_depth:
            if tag == self._silent_tag:
                self._silent_depth += -1 if is_end_tag else 1
        elif not is_end_tag and _is_ignored(tag, attributes):
            self._silent_tag, self._silent_depth = tag, 1
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()

    def finish(self) -> Page:
        self._end_block()
        self._close_down_to(1)
        [root] = self._nodes
        root.children = group_repeated_siblings(root.children)
        page_hash = zlib.crc32(
            "".join(self._blocks[i] for i in _content_blocks(root)).encode()
        )
        for node in root.walk():
            if node.blocks:
                text = "".join([self._blocks[i] for i in node.blocks])
                link_chars = sum([self._block_link_chars[i] for i in node.blocks])
                node.slot = Slot.of(text, min(link_chars, len(text)), page_hash)
        return Page(root, self._blocks)

    def _open(self, tag: str, attributes: str) -> None:
        current_tag = self._tags[-1]
        if tag not in ("noscript", "template") and current_tag in (
            "p",
            "head",
            *HEADING_TAGS,
        ):
            self._close({current_tag})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._tags) >= _MAX_DEPTH:
            self._too_deep += tag in _CONTAINER_TAGS
        else:
            self._tags.append(tag)
            self._nodes.append(Node(_label(tag, attributes)))

    def _close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags:
                self._close_down_to(depth)
                return
            if self._tags[depth] in scope_tags:
                return

    def _close_down_to(self, depth: int) -> None:
        self._in_link = False
        while len(self._tags) > depth:
            self._tags.pop()
            node = self._nodes.pop()
            if len(node.children) > 1:
                node.children = group_repeated_siblings(node.children)
            if node.children:
                self._nodes[-1].children.append(node)

    def _end_block(self) -> None:
        self._silent_depth = 0
        if not self._pending:
            return
        block = "".join(self._pending).strip()
        if "  " in block or not block.isprintable():
            block = " ".join(block.split())
        if block:
            siblings = self._nodes[-1].children
            if not siblings or siblings[-1].label != TEXT:
                siblings.append(Node(TEXT, blocks=[]))
            siblings[-1].blocks.append(len(self._blocks))
            self._blocks.append(block)
            self._block_link_chars.append(self._link_chars)
        self._pending, self._link_chars = [], 0


def _content_blocks(node: Node) -> list[int]:
    """Return the indices of non-boilerplate blocks, used to fingerprint the page.

    Excluding boilerplate gives duplicates of a page the same fingerprint.
    """
    if node.label.endswith(BOILERPLATE_MARKER):
        return []
    return node.blocks or [
        block for child in node.children for block in _content_blocks(child)
    ]
