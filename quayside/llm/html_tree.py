"""Parse HTML into an element tree as browsers do, inferring omitted tags and tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 200

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE_TAGS = frozenset("table template".split())
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"caption", "object"}
_LIST_ITEM_SCOPE_TAGS = (BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SCOPE_TAGS),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the input, keeping the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list


def _unescape_char_refs(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the Unicode range,
    because Python refuses to parse integers with thousands of digits.
    """
    return (
        unescape(
            _LONG_CHAR_REF_PATTERN.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
            )
        )
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {}, [])
        self._open = [self.root]

    def _find(self, tags: set[str], scope_tags: frozenset[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0

    def _close(self, tags: set[str], scope_tags: frozenset[str]) -> bool:
        if depth := self._find(tags, scope_tags):
            del self._open[depth:]
        return depth > 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        del self._open[MAX_DEPTH:]
        element = Element(tag, attributes, [])
        self._open[-1].children.append(element)
        self._open.append(element)

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        # Elements that belong in <head> are never rendered anyway, so these three tags need no node.
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        if tag in _TABLE_PART_TAGS and not self._enter_table(tag):
            return
        self._push(tag, attributes)
        if (
            tag in _VOID_TAGS
            or self_closing
            and self._find({"svg", "math"}, BLOCK_TAGS)
        ):
            self._open.pop()

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a valid parent for a table tag, adding an implied row for a cell if needed.

        Return False if no table is in scope.
        """
        parent_tags = {"table"} | (
            ROW_GROUP_TAGS
            if tag == "tr"
            else ROW_GROUP_TAGS | {"tr"} if tag in CELL_TAGS else set()
        )
        if depth := self._find(parent_tags, _TABLE_SCOPE_TAGS):
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push("tr", {})
        return depth > 0

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE_TAGS:
            self._close({tag}, frozenset() if tag == "template" else _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in ("button", "object"):
            closed = self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
            if tag == "p" and not closed:
                self._open[-1].children.append(Element("p", {}, []))
        elif depth := self._find({tag}, _SCOPE_TAGS):
            # Close the inline element, but keep any block elements inside it open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    @property
    def current(self) -> str:
        return self._open[-1].tag


def parse_html(html: str) -> Element:
    """Parse a page and return its body. Elements nested beyond ``MAX_DEPTH`` become siblings and keep their text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.text(_unescape_char_refs(html[position : match.start()]))
        position, tag, raw_attributes = (
            match.end(),
            (match["tag"] or "").lower(),
            match["attributes"],
        )
        if match["closing"]:
            builder.end(tag)
        elif tag:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
            }
            builder.start(tag, attributes, raw_attributes.endswith("/"))
            if tag in _RAW_TEXT_TAGS and builder.current == tag:
                content = html[
                    position : _RAW_TEXT_END_PATTERNS[tag]
                    .search(html, position)
                    .start()
                ]
                builder.text(
                    _unescape_char_refs(content) if tag == "textarea" else content
                )
                position += len(content)
    builder.text(_unescape_char_refs(html[position:]))
    return builder.root
