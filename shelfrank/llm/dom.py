"""Parse HTML into a tree of block elements with their text, and align two such trees."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# A tree stored as one `(parent, label)` per node. Parents precede children; node 0 is the root.
Layout = Sequence[tuple[int, str]]

UNMATCHED = -1

# HTML tag groups: layout containers, prose elements, void elements, and elements whose content is
# never rendered as text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section"
    " table tbody td tfoot thead tr".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary"
    " th ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Open elements that a start tag implicitly closes, in addition to an open `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags and class, id or role keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice popup promo related share sidebar social sponsor sponsored"
    " subscribe".split()
)
# Words after one of these modifiers, as in `page-with-sidebar`, do not describe the element itself.
_MODIFIERS = frozenset("category has no tag with without".split())

# Elements beyond these limits are merged into their parent's node. Their text is kept.
_MOST_NODES, _MOST_DEPTH = 1000, 100

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Block(NamedTuple):
    """Text between two block boundaries. `prose` is the number of characters outside links."""

    node: int
    text: str
    prose: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    in_link: bool
    hidden_by: str


def get_tag(label: str) -> str:
    """Return the tag name from a node label."""
    return label.partition(".")[0]


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's classes, id and role with digits removed, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return re.sub(r"\d+", "", names).split(), is_hidden


def _is_boilerplate(names: list[str]) -> bool:
    tokenized = (re.split("[-_]+", name) for name in names)
    prefixes = (
        takewhile(lambda word: word not in _MODIFIERS, words) for words in tokenized
    )
    return not all(map(_BOILERPLATE_WORDS.isdisjoint, prefixes))


class Page:
    """An HTML page parsed into a `layout` and text `blocks`. Tolerates any malformed markup.

    Repeated siblings, such as paragraphs or list items, share one node, so pages built from the
    same template have similar layouts regardless of length. With `hints`, text that the markup
    identifies as boilerplate (menus, ads, comments, etc.) is dropped.
    """

    def __init__(self, html: str, hints: bool = True) -> None:
        self.layout: list[tuple[int, str]] = [(UNMATCHED, "body")]
        self.blocks: list[Block] = []
        self._hints = hints
        self._stack = [_OpenElement("", 0, 0, False, "")]
        self._open_tags: Counter[str] = Counter()
        self._shared: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        self._linked = 0

        tokens = _MARKUP_PATTERN.split(html)
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[i::5] for i in range(2, 6)), strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.hidden_by:
            self._parts.append(text := unescape(text))
            self._linked += len(text.strip()) if current.in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                prose_chars = max(0, len(text) - self._linked)
                self.blocks.append(Block(self._stack[-1].node, text, prose_chars))
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in CONTAINER_TAGS or tag in _PROSE_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        is_empty = tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        )
        if is_empty or tag in ("html", "head", "body"):
            return
        while is_block:
            enclosing_tag = self._stack[self._stack[-1].block_depth].tag
            if enclosing_tag != "p" and enclosing_tag not in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                break
            self._end(enclosing_tag)

        parent = self._stack[-1]
        should_parse = attributes and (is_block or not parent.hidden_by)
        names, is_hidden = (
            _parse_attributes(attributes) if should_parse else ([], False)
        )
        hidden_by = (
            "style" if is_hidden or tag in _NON_TEXT_TAGS else self._hiding(tag, names)
        )
        node = parent.node
        if is_block and not (parent.hidden_by and hidden_by):
            node = self._child(node, tag, names)
        depth = len(self._stack) if is_block else parent.block_depth
        self._stack.append(
            _OpenElement(tag, node, depth, parent.in_link or tag == "a", hidden_by)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in CONTAINER_TAGS or tag in _PROSE_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._stack[-1].block_depth == len(self._stack) - 1:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _hiding(self, tag: str, names: list[str]) -> str:
        """Return the reason a new element's text is excluded, or an empty string if it is kept."""
        inherited = self._stack[-1].hidden_by
        if not self._hints or inherited == "style":
            return inherited
        is_headline = (
            tag == "h1" and inherited == "header" and self._open_tags["article"]
        )
        # Some sites wrap the whole page in a form.
        if tag == "main" or is_headline or (tag == "article" and inherited == "form"):
            return ""
        if names and _is_boilerplate(names):
            return "name"
        return tag if tag in _BOILERPLATE_TAGS else inherited

    def _child(self, parent: int, tag: str, names: list[str]) -> int:
        entry = (parent, ".".join([tag, *names[:1]]))
        if entry in self._shared:
            return self._shared[entry]
        if len(self.layout) >= _MOST_NODES or len(self._stack) > _MOST_DEPTH:
            return parent
        # Containers with no class, id or role are identified by position only.
        if names or tag in _PROSE_TAGS or tag == "tr":
            self._shared[entry] = len(self.layout)
        self.layout.append(entry)
        return len(self.layout) - 1


def get_children(layout: Layout) -> list[list[int]]:
    """Return the children of each node, in document order."""
    children: list[list[int]] = [[] for _ in layout]
    for node, (parent, _) in enumerate(layout[1:], 1):
        children[parent].append(node)
    return children


def align_layout(layout: Layout, template: Layout) -> list[int]:
    """Map each node of `layout` to its matching node in `template`, or to `UNMATCHED`.

    Uses simple tree matching (Yang, "Identifying syntactic differences between two programs",
    1991): the maximum matching of equal labels that preserves parents and sibling order.
    """
    layout_children = get_children(layout)
    template_children = get_children(template)

    def match_subtrees(node: int, template_node: int) -> list[tuple[int, int]]:
        curr_row: list[list[tuple[int, int]]] = [[]] * (
            len(template_children[template_node]) + 1
        )
        for child in layout_children[node]:
            prev_row, curr_row = curr_row, [[]]
            for i, template_child in enumerate(template_children[template_node]):
                candidates = [curr_row[i], prev_row[i + 1]]
                if layout[child][1] == template[template_child][1]:
                    candidates.append(
                        prev_row[i] + match_subtrees(child, template_child)
                    )
                curr_row.append(max(candidates, key=len))
        return [(node, template_node), *curr_row[-1]]

    alignment = dict(match_subtrees(0, 0))
    return [alignment.get(node, UNMATCHED) for node in range(len(layout))]
