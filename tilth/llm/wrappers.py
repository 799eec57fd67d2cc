"""Wrapper induction: union-free regular expressions over page token streams.

Based on Crescenzi, Mecca and Merialdo (VLDB 2001). A wrapper consists of tags, text slots, and groups
that may be optional or repeated, with no alternation. A single page is itself a wrapper. Aligning two
wrappers generalises them: text mismatches become slots, and tag mismatches become repeated groups if
they match adjacent siblings, or optional groups otherwise.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from tilth.llm.markup import CLOSE, LINKS, OPEN, TEXT

_MAX_GROUP_SIZE = 4


@dataclass(eq=False)
class Node:
    """A wrapper tree node: an element, a group of adjacent siblings, or a slot.

    A single-page wrapper also stores each slot's ``values`` as ``(position, text)`` pairs, and counts
    each node's ``occurrences``.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    values: list[tuple[int, str]] = field(default_factory=list)
    occurrences: int = 1

    @property
    def is_slot(self) -> bool:
        return self.label in (TEXT, LINKS)

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def characters(self) -> int:
        return sum(len(text) for _, text in self.values)

    def text_slots(self) -> list["Node"]:
        return [node for node in self.walk() if node.label == TEXT]

    def walk(self) -> list["Node"]:
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return nodes

    def expression(self) -> str:
        """Render the wrapper as a regular expression, such as ``<ul>(<li>#links</li>)+</ul>(<p>#text</p>)?``."""
        inner = "".join(child.expression() for child in self.children)
        body = (
            self.label
            if self.is_slot
            else inner if self.is_group else f"<{self.label}>{inner}</{self.label}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_lists(self) -> list:
        """Convert the wrapper to JSON-serializable nested lists, omitting page values."""
        children = [child.to_lists() for child in self.children]
        return [self.label, children, self.optional, self.repeated]

    @classmethod
    def from_lists(cls, serialized: list) -> "Node":
        label, children, *flags = serialized
        return cls(label, [cls.from_lists(child) for child in children], *flags)


def text_hash(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def build_page_wrapper(tokens: Iterable[tuple[str, str]]) -> Node:
    """Build a wrapper from a well-nested token stream, storing the page's text in its slots."""
    stack = [Node("page")]
    for position, (kind, value) in enumerate(tokens):
        if kind == OPEN:
            stack.append(Node(value))
        elif kind != CLOSE:
            _append(stack[-1].children, Node(kind, values=[(position, value)]))
        elif (element := stack.pop()).children:
            _append(stack[-1].children, element)
    return stack[0]


def generalise(wrapper: Node, other: Node) -> None:
    """Merge ``other`` into ``wrapper`` in place, so it accepts the pages of both. ``other`` must not be reused."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.occurrences += other.occurrences
    if wrapper.is_slot:
        wrapper.values += other.values
        return
    merged = []
    for child, other_child in _align(wrapper.children, other.children):
        if child and other_child:
            generalise(child, other_child)
        else:
            (child or other_child).optional = True
        merged.append(child or other_child)
    wrapper.children = merged


def match_slots(wrapper: Node, page: Node) -> Iterator[tuple[Node, Node]]:
    """Yield matching ``(page slot, wrapper slot)`` pairs without modifying either tree."""
    if page.is_slot:
        yield page, wrapper
    for wrapper_child, page_child in _align(wrapper.children, page.children):
        if wrapper_child and page_child:
            yield from match_slots(wrapper_child, page_child)


def compute_path_ids(wrapper: Node) -> dict[Node, int]:
    """Map each element and slot to a hash of its path, so the same path has the same ID across wrappers."""
    path_ids, elements = {wrapper: 0}, [wrapper]
    for element in elements:
        label_counts = Counter()
        for child in _flatten_groups(element.children):
            label_counts[child.label] += 1
            path_ids[child] = text_hash(
                f"{path_ids[element]} {child.label} {label_counts[child.label]}"
            )
            elements.append(child)
    return path_ids


def _flatten_groups(nodes: list[Node]) -> Iterator[Node]:
    for node in nodes:
        yield from _flatten_groups(node.children) if node.is_group else [node]


def _append(siblings: list[Node], node: Node) -> None:
    """Append a node, then merge trailing siblings into a repeated node while they match the preceding ones."""
    siblings.append(node)
    width = 1
    while width < min(len(siblings), _MAX_GROUP_SIZE + 1):
        suffix = siblings[-width:]
        preceding = siblings[-2 * width : -width]
        if width > 1 and preceding[-1].label == _group_label(suffix):
            del siblings[-width:]
        elif len(preceding) == width and all(map(_is_same_kind, preceding, suffix)):
            siblings[-2 * width :] = [_make_group(preceding)]
        else:
            width += 1
            continue
        generalise(siblings[-1], _make_group(suffix))
        siblings[-1].repeated = True
        width = 1


def _is_same_kind(one: Node, other: Node) -> bool:
    """Return whether two siblings have the same label and, unless they are slots, share a child label.

    The label alone is not enough: a menu and an article may both be a plain ``div``.
    """
    if one.label != other.label:
        return False
    return one.is_slot or not {child.label for child in one.children}.isdisjoint(
        c.label for c in other.children
    )


def _group_label(nodes: list[Node]) -> str:
    return f"({' '.join(node.label for node in nodes)})"


def _make_group(nodes: list[Node]) -> Node:
    return nodes[0] if len(nodes) == 1 else Node(_group_label(nodes), nodes)


def _apply_model_groups(nodes: list[Node], model: list[Node]) -> list[Node]:
    """Return ``nodes``, grouping each run that matches one repetition of a group in ``model``."""
    group_labels = {node.label for node in model if node.is_group}
    result = []
    for node in nodes:
        result.append(node)
        for width in (
            range(2, min(len(result), _MAX_GROUP_SIZE) + 1) if group_labels else ()
        ):
            if _group_label(result[-width:]) in group_labels:
                result[-width:] = [_make_group(result[-width:])]
                break
    return result


def _align(
    left: list[Node], right: list[Node]
) -> list[tuple[Node | None, Node | None]]:
    """Align two sequences on a longest common subsequence (LCS) of labels, pairing unmatched nodes with ``None``."""
    if [node.label for node in left] == [node.label for node in right]:
        return list(zip(left, right, strict=True))
    left, right = (
        _apply_model_groups(left, right)[::-1],
        _apply_model_groups(right, left)[::-1],
    )

    # Allison-Dix bit-parallel LCS: bit i of lcs_rows[j] is set if left[i] extends the LCS with right[:j].
    label_masks: dict[str, int] = {}
    for index, node in enumerate(left):
        label_masks[node.label] = label_masks.get(node.label, 0) | 1 << index
    lcs_rows = [0]
    for node in right:
        candidate_bits = lcs_rows[-1] | label_masks.get(node.label, 0)
        lcs_rows.append(
            candidate_bits
            & ((candidate_bits - (lcs_rows[-1] << 1 | 1)) ^ candidate_bits)
        )

    pairs = []
    while left or right:
        if left and right and left[-1].label == right[-1].label:
            pairs.append((left.pop(), right.pop()))
        elif left and not lcs_rows[len(right)] >> (len(left) - 1) & 1:
            pairs.append((left.pop(), None))
        else:
            pairs.append((None, right.pop()))
    return pairs
