"""Extract the main article from a page using slot statistics from its host's wrapper."""

from __future__ import annotations

import re
from collections.abc import Iterator

from shelftally.llm.pages.markup import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    PROSE_TAGS,
    Page,
    tag_of,
)
from shelftally.llm.pages.wrappers import TEXT, Node, apply_wrapper

_LANDMARK_TAGS = ("article", "main")
_PLAIN_LABELS = PROSE_TAGS | {"tr", "td"}
_ARTICLE_HEADER = re.compile("article|entry|post|story", re.IGNORECASE)

# Weight multipliers for landmarks, siblings of a title, repeated records and template text.
_LANDMARK_WEIGHT = 4.0
_TITLED_WEIGHT = 4.0
_RECORD_WEIGHT = 0.25
_TEMPLATE_WEIGHT = 0.02

_MENU_LINK_SHARE = 0.8


def extract_article_text(page: Page, wrapper: Node) -> str:
    """Return the article's text blocks in document order, one per line.

    The article is found by descending into the elements with the most data, meaning non-link,
    non-template text averaged over the host's pages. Boilerplate, menus and template-only
    containers inside it are dropped. Plain paragraphs, headings and lists are kept regardless of
    how often the host repeats them.
    """
    apply_wrapper(page.tree, wrapper)
    _unmark_content_containers(page.tree)
    if not _holds(page.tree, "h1"):
        _unmark_article_title(page.tree, in_landmark=False)
    weights: dict[Node, float] = {}
    _compute_weights(page.tree, weights)

    article, titles = page.tree, []
    while (
        container := _find_article_container(article, weights, article is page.tree)
    ) is not None:
        children = _parts(article)
        preceding = [
            child
            for child in children[: children.index(container)]
            if not _is_boilerplate(child)
        ]
        titles = [title for child in preceding for title in _find_titles(child)][
            -1:
        ] or titles
        article = container
    if any(_find_titles(article)) or tag_of(article.label) == "article":
        titles = []
    _mark_comment_threads(article, weights)
    slots = [slot for node in [*titles, article] for slot in _content_slots(node)]
    return "\n".join(
        [page.blocks[i] for i in sorted(i for slot in slots for i in slot.blocks)]
    )


def _parts(node: Node) -> list[Node]:
    return [member for child in node.children for member in child.members()]


def _is_boilerplate(node: Node) -> bool:
    return node.label.endswith(BOILERPLATE_MARKER)


def _holds(node: Node, *tags: str) -> bool:
    """Return whether the node or any descendant outside boilerplate has one of the tags."""
    children = (child for child in _parts(node) if not _is_boilerplate(child))
    return tag_of(node.label) in tags or any(_holds(child, *tags) for child in children)


def _has_data(node: Node) -> bool:
    return any(n.slot and not n.slot.is_template for n in node.walk())


def _find_titles(node: Node) -> Iterator[Node]:
    if tag_of(node.label) == "h1" and _has_data(node):
        yield node
    for child in _parts(node):
        if not _is_boilerplate(child):
            yield from _find_titles(child)


def _data_chars(node: Node) -> float:
    """Return the mean text length, excluding links and nested boilerplate.

    Template text is heavily down-weighted.
    """
    if slot := node.slot:
        chars = (slot.chars - slot.link_chars) / slot.occurrences
        return _TEMPLATE_WEIGHT * chars if slot.is_template else chars
    return sum(
        _data_chars(child) for child in _parts(node) if not _is_boilerplate(child)
    )


def _unmark_content_containers(root: Node) -> None:
    """Clear the boilerplate marker on containers that hold the title and most of the data.

    This handles articles wrapped in a form or an element with a class like "with-sidebar".
    """
    for node in reversed(list(root.walk())):
        is_candidate = _is_boilerplate(node) and tag_of(node.label) in (
            "form",
            "div",
            "section",
        )
        if (
            is_candidate
            and _holds(node, "h1", "main")
            and _data_chars(node) > _data_chars(root)
        ):
            node.label = node.label.removesuffix(BOILERPLATE_MARKER)


def _unmark_article_title(node: Node, in_landmark: bool) -> None:
    """Replace a header with its ``h1`` if that is the article title rather than the site title."""
    for child in _parts(node):
        if not _is_boilerplate(child):
            _unmark_article_title(
                child, in_landmark or tag_of(child.label) in _LANDMARK_TAGS
            )
        elif "header" in child.label.lower() and _holds(child, "h1"):
            titles = [
                descendant
                for descendant in child.walk()
                if tag_of(descendant.label) == "h1"
            ]
            title_varies = any(
                n.slot.constant is None for n in titles[0].walk() if n.slot
            )
            if title_varies or in_landmark or _ARTICLE_HEADER.search(child.label):
                child.label, child.children = "h1", titles[0].children


def _is_record(node: Node) -> bool:
    """Return whether the node is a repeated multi-field item, such as a comment or teaser."""
    if not node.repeats or tag_of(node.label) not in ("div", "li", "article"):
        return False
    labels = [child.label for child in _parts(node)]
    return len(labels) > 1 and not PROSE_TAGS.union([TEXT]).issuperset(labels)


def _mark_comment_threads(article: Node, weights: dict[Node, float]) -> None:
    """Mark containers of repeated records after the article body as boilerplate."""

    def get_block_indices(node: Node) -> list[int]:
        return [
            block for descendant in node.walk() for block in descendant.blocks or ()
        ]

    children = _parts(article)
    body_end = max(get_block_indices(max(children, key=weights.get))) if children else 0
    for child in children:
        if not _is_boilerplate(child) and any(map(_is_record, child.walk())):
            child.label += BOILERPLATE_MARKER * (
                min(get_block_indices(child)) > body_end
            )


def _compute_weights(node: Node, weights: dict[Node, float]) -> float:
    tag, children = tag_of(node.label), _parts(node)
    if _is_boilerplate(node):
        weight = 0.0
    elif tag == TEXT:
        weight = _data_chars(node)
    else:
        title_flags = [tag_of(child.label) == "h1" for child in children]
        sibling_factor = _TITLED_WEIGHT if any(title_flags) else 1
        factors = [1 if is_title else sibling_factor for is_title in title_flags]
        weight = sum(
            [
                _compute_weights(child, weights) * factor
                for child, factor in zip(children, factors)
            ]
        )
        if tag in _LANDMARK_TAGS and not node.repeats:
            weight *= _LANDMARK_WEIGHT
        elif _is_record(node):
            weight *= _RECORD_WEIGHT
    weights[node] = weight
    return weight


def _find_article_container(
    node: Node, weights: dict[Node, float], is_root: bool
) -> Node | None:
    """Return the child of ``node`` that contains the whole article, if any."""
    children = _parts(node)
    if tag_of(node.label) == "article" or not weights[node]:
        return None
    candidate = max(children, key=weights.get)
    if _holds(candidate, *_LANDMARK_TAGS):
        return candidate
    if candidate.label == TEXT or tag_of(candidate.label) in PROSE_TAGS:
        return None
    if _holds(candidate, "h1"):
        return candidate
    spans_siblings = candidate.repeats or any(
        _continues_article(child, candidate, is_root) for child in children
    )
    return None if spans_siblings else candidate


def _continues_article(sibling: Node, candidate: Node, is_root: bool) -> bool:
    """Return whether ``sibling`` indicates that the article extends beyond ``candidate``."""
    tag = tag_of(sibling.label)
    if sibling is candidate or _is_boilerplate(sibling) or (is_root and tag != "p"):
        return False
    if tag == "p" or tag in HEADING_TAGS:
        return tag not in ("p", "h1") or _has_data(sibling)
    are_paragraphs = str(sibling) == str(candidate) == f"div({TEXT})"
    return (
        are_paragraphs
        and _has_data(sibling)
        and not sibling.children[0].slot.link_chars
    )


def _content_slots(node: Node) -> Iterator[Node]:
    """Yield text slots, skipping boilerplate, menus and template-only containers.

    An article that looks entirely like template text is kept, since this only means that the
    host has served it many times.
    """
    for child in _parts(node):
        if child.slot:
            is_mostly_links = (
                child.slot.link_chars > _MENU_LINK_SHARE * child.slot.chars
            )
            if (
                not is_mostly_links
                or node.label == "p"
                or tag_of(node.label) in HEADING_TAGS
            ):
                yield child
        elif not _is_boilerplate(child):
            if child.label in _PLAIN_LABELS or _has_data(child) or not _has_data(node):
                yield from _content_slots(child)
