"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

Follows Crescenzi, Mecca and Merialdo, "Towards Automatic Data Extraction from Large Web Sites"
(2001). Each page is itself an expression, and merging two expressions produces one that matches
the pages of both. Tokens are aligned level by level, and mismatches are resolved as follows:

- differing text marks a slot as data rather than template;
- an unmatched element that resembles its neighbour forms a repeated group;
- any other unmatched element becomes optional.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

TEXT = "#text"
GROUP = "#group"

# Without a class, these tags may be distinct layout regions, so a few repeats do not imply a list.
_LAYOUT_LABELS = frozenset({"article", "div", "table", "tr", "td"})
_LAYOUT_PARTS = 8
_MAX_ALIGNMENT_CELLS = 10_000


class Slot(NamedTuple):
    """Statistics for one text position, aggregated across pages.

    ``values`` and ``pages`` are 64-bit bitmaps, with a bit set for the hash of each text value and
    each page containing the slot, respectively. They approximate distinct counts, so duplicate
    pages do not cause text to be classified as template. ``constant`` is the hash of the text if it
    never varies, otherwise ``None``.
    """

    occurrences: int
    chars: int
    link_chars: int
    values: int
    pages: int
    constant: int | None

    @classmethod
    def of(cls, text: str, link_chars: int, page_hash: int) -> Slot:
        """Create a slot from the text of a single page."""
        text_hash = zlib.crc32(text.encode())
        return cls(
            1,
            len(text),
            link_chars,
            1 << text_hash % 64,
            1 << page_hash % 64,
            text_hash,
        )

    def plus(self, other: Slot) -> Slot:
        """Return the combined statistics of both slots."""
        return Slot(
            self.occurrences + other.occurrences,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.values | other.values,
            self.pages | other.pages,
            self.constant if self.constant == other.constant else None,
        )

    @property
    def is_template(self) -> bool:
        """Whether the text is constant across distinct pages or has far fewer values than pages."""
        min_pages_per_value = 4 if self.constant is None else 2
        return self.pages.bit_count() >= min_pages_per_value * self.values.bit_count()


@dataclass(slots=True, eq=False)
class Node:
    """An element, a ``TEXT`` slot, or a ``GROUP`` whose members occur any number of times.

    ``repeats`` marks a node that represents multiple siblings. In a single page's expression,
    ``blocks`` holds the indices of the slot's text blocks.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeats: bool = False
    slot: Slot | None = None
    blocks: list[int] | None = None

    def __str__(self) -> str:
        """Format the expression, with ``a(...)`` denoting an element and its contents."""
        child_exprs = [str(child) for child in self.children]
        if self.label == GROUP:
            members = (
                child_exprs
                if len(child_exprs) == 1
                else [f"{member}?" for member in child_exprs]
            )
            return f"({' '.join(members)}){'*' if self.optional else '+'}"
        body = (
            self.label
            if self.label == TEXT
            else f"{self.label}({' '.join(child_exprs)})"
        )
        return f"{body}?" if self.optional else body

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def members(self) -> list[Node]:
        """Return the group's members, or ``[self]`` if this node is not a group."""
        return self.children if self.label == GROUP else [self]

    def to_json(self) -> str:
        """Serialize the expression and its slot statistics to JSON."""
        get_fields = attrgetter("label", "children", "optional", "repeats", "slot")
        return json.dumps(self, default=get_fields)

    @classmethod
    def from_json(cls, text: str) -> Node:
        """Deserialize an expression produced by ``to_json``."""

        def build(label, children, optional, repeats, slot) -> Node:
            nodes = [build(*child) for child in children]
            return cls(label, nodes, optional, repeats, slot and Slot(*slot))

        return build(*json.loads(text))


def group_repeated_siblings(siblings: list[Node]) -> list[Node]:
    """Collapse each span of a page's siblings with a recurring repetition key into a group."""
    if len({node.label for node in siblings}) == len(siblings):
        return siblings
    siblings = [
        node
        for _, run in groupby(siblings, _repetition_key)
        for node in _group_records(list(run))
    ]
    keys = list(map(_repetition_key, siblings))
    counts = Counter(keys)
    last_index = {key: index for index, key in enumerate(keys)}
    grouped, start, end = [], 0, 0
    for index, (node, key) in enumerate(zip(siblings, keys)):
        is_list_item = node.label not in _LAYOUT_LABELS or counts[key] > _LAYOUT_PARTS
        end = max(end, last_index[key] if is_list_item else index)
        if index == end:
            grouped.append(node if start == end else _group(siblings[start : end + 1]))
            start = end + 1
    return grouped


def merge(ours: Node, theirs: Node) -> Node:
    """Return an expression that matches everything either input matches.

    Both inputs may be mutated and must not be reused.
    """
    optional = ours.optional or theirs.optional
    if GROUP in (ours.label, theirs.label):
        ours = _group([ours, theirs])
    else:
        ours.repeats |= theirs.repeats
        if ours.label != TEXT:
            ours.children = _merge_siblings(ours.children, theirs.children)
        elif ours.slot:
            ours.slot = ours.slot.plus(theirs.slot)
        else:
            ours.blocks += theirs.blocks
    ours.optional = optional
    return ours


def apply_wrapper(page: Node, wrapper: Node) -> None:
    """Copy the wrapper's slot statistics and repeat flags to matching nodes of ``page``.

    Nodes with no counterpart in the wrapper are left unchanged.
    """
    page.repeats |= wrapper.repeats
    if page.label == TEXT:
        page.slot = wrapper.slot
        return
    pairs = _align(wrapper.children, page.children)
    for ordered_pairs in (pairs, reversed(pairs)):
        last_match = None
        for wrapper_node, node in ordered_pairs:
            last_match = wrapper_node if wrapper_node and node else last_match
            is_direct_match = wrapper_node and ordered_pairs is pairs
            extends_group = (
                not wrapper_node and last_match and last_match.label == GROUP
            )
            if node and (is_direct_match or extends_group):
                by_label = {member.label: member for member in last_match.members()}
                for member in node.members():
                    if member.label in by_label:
                        apply_wrapper(member, by_label[member.label])


def prune(wrapper: Node, max_slots: int) -> Node:
    """Keep the ``max_slots`` most frequent slots. Pruned slots fall back to per-page statistics."""
    slots = [node for node in wrapper.walk() if node.slot]
    if len(slots) > max_slots:
        top_slots = set(
            sorted(slots, key=lambda node: -node.slot.occurrences)[:max_slots]
        )
        for node in reversed(list(wrapper.walk())):
            node.children = [
                child for child in node.children if child.children or child in top_slots
            ]
    return wrapper


def _repetition_key(node: Node) -> str | Node:
    """Return the grouping key shared by siblings that repeat the same pattern."""
    if node.label == GROUP:
        return node
    return str(node) if node.label in _LAYOUT_LABELS else node.label


def _group_records(run: list[Node]) -> list[Node]:
    """Group adjacent layout nodes with the same multi-field structure, even if only two."""
    is_list = (
        len(run) > 1 and run[0].label in _LAYOUT_LABELS and len(run[0].children) > 1
    )
    return [_group(run)] if is_list else run


def _group(nodes: list[Node]) -> Node:
    members: dict[str, Node] = {}
    for node in nodes:
        for member in node.members():
            member.optional = False
            if member.label in members:
                merge(members[member.label], member).repeats = True
            else:
                members[member.label] = member
    return Node(GROUP, [members[label] for label in sorted(members)])


def _merge_siblings(ours: list[Node], theirs: list[Node]) -> list[Node]:
    entries = [
        (merge(a, b), True) if a and b else (a or b, False)
        for a, b in _align(ours, theirs)
    ]
    if not all(is_matched for _, is_matched in entries):
        entries = _merge_unmatched_nodes(_merge_unmatched_nodes(entries)[::-1])[::-1]
        for node, is_matched in entries:
            node.optional |= not is_matched
    return [node for node, _ in entries]


def _merge_unmatched_nodes(entries: list[tuple[Node, bool]]) -> list[tuple[Node, bool]]:
    """Group each unmatched node with the preceding matched node if it is a repetition of it."""
    resolved = []
    for node, is_matched in entries:
        if (
            not is_matched
            and resolved
            and resolved[-1][1]
            and _is_repetition(resolved[-1][0], node)
        ):
            optional = resolved[-1][0].optional
            resolved[-1] = (_group([resolved[-1][0], node]), True)
            resolved[-1][0].optional = optional
        else:
            resolved.append((node, is_matched))
    return resolved


def _is_repetition(neighbour: Node, node: Node) -> bool:
    if any(
        all(n.slot.is_template for n in side.walk() if n.slot)
        for side in (neighbour, node)
    ):
        return False
    if neighbour.label != GROUP:
        return str(neighbour).rstrip("?") == str(node).rstrip("?")
    structure_by_label = {
        member.label: _structure(member) for member in neighbour.members()
    }
    return all(
        _structure(member) <= structure_by_label.get(member.label, set())
        for member in node.members()
    )


def _structure(node: Node) -> set:
    return {n.label for n in node.walk()} - {GROUP}


def _features(node: Node) -> set:
    slots = [n.slot for n in node.walk() if n.slot]
    text_features = {("text", slot.constant) for slot in slots}
    return (
        _structure(node)
        | text_features
        | {2 * slot.link_chars > slot.chars for slot in slots}
    )


def _align(
    ours: list[Node], theirs: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Align two node sequences in order, matching the most similar nodes that share a label."""
    if len(ours) == len(theirs) and all(map(_has_common_labels, ours, theirs)):
        return list(zip(ours, theirs))
    if len(ours) * len(theirs) > _MAX_ALIGNMENT_CELLS:
        i, j = len(ours) // 2, len(theirs) // 2
        return _align(ours[:i], theirs[:j]) + _align(ours[i:], theirs[j:])

    def get_labels_and_features(nodes: list[Node]) -> list[tuple[set, set]]:
        label_sets = [{member.label for member in node.members()} for node in nodes]
        return [
            (labels, _features(n) if labels & ambiguous else labels)
            for n, labels in zip(nodes, label_sets)
        ]

    label_counts = [
        Counter(m.label for node in side for m in node.members())
        for side in (ours, theirs)
    ]
    ambiguous = {
        label for counts in label_counts for label, n in counts.items() if n > 1
    }
    left = get_labels_and_features(ours)
    right = get_labels_and_features(theirs)
    scores = [[0.0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, (our_labels, a) in reversed(list(enumerate(left))):
        for j, (their_labels, b) in reversed(list(enumerate(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if not our_labels.isdisjoint(their_labels):
                match_score = 1 + len(a & b) / len(a | b) + 0.1 * (not ours[i].optional)
                scores[i][j] = max(scores[i][j], scores[i + 1][j + 1] + match_score)

    pairs, i, j = [], 0, 0
    while i < len(ours) or j < len(theirs):
        skip_ours = i < len(ours) and scores[i][j] == scores[i + 1][j]
        skip_theirs = (
            not skip_ours and j < len(theirs) and scores[i][j] == scores[i][j + 1]
        )
        pairs.append(
            (None if skip_theirs else ours[i], None if skip_ours else theirs[j])
        )
        i, j = i + (not skip_theirs), j + (not skip_ours)
    return pairs


def _has_common_labels(ours: Node, theirs: Node) -> bool:
    if GROUP not in (ours.label, theirs.label):
        return ours.label == theirs.label
    return not {m.label for m in ours.members()}.isdisjoint(
        m.label for m in theirs.members()
    )
