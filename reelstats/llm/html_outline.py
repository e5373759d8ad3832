"""Split an HTML page into text blocks and hash the subtree of each block element.

The parser runs in linear time with an explicit stack, so it handles malformed or deeply nested HTML.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_digest, xxh32_intdigest


class Role(Enum):
    """An element's content type, inferred from its tag and attributes. `FURNITURE` is boilerplate."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    LIKELY_CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    LIKELY_FURNITURE = auto()


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they are parsed and rendered.
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
STRUCTURE_TAGS = HEADING_TAGS | _parse_name_set("li dt dd td th tr thead caption")
CONTAINER_TAGS = _parse_name_set("article body center div form main section td")
_BLOCK_TAGS = STRUCTURE_TAGS | CONTAINER_TAGS
_BLOCK_TAGS |= _parse_name_set(
    """address aside blockquote details dialog dl fieldset figcaption figure footer header hgroup
    html legend menu nav ol p pre summary table tbody tfoot ul"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "script style title textarea noscript iframe noembed noframes"
)
# Tags with optional end tags, mapped to (siblings they implicitly close, parents that scope this).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Tags and ARIA roles.
_EXPLICIT_ROLES = {
    Role.FURNITURE: _parse_name_set(
        """nav aside footer menu dialog button select svg template object video audio canvas
        navigation complementary contentinfo menubar search alert alertdialog toolbar"""
    ),
    Role.HEADER: _parse_name_set("header banner"),
    Role.LIKELY_FURNITURE: _parse_name_set("form"),
    Role.ARTICLE: _parse_name_set("article"),
    Role.MAIN: _parse_name_set("main"),
}
# Keywords in class names and ids.
_ROLE_KEYWORDS = {
    Role.FURNITURE: _parse_name_set(
        "comment comments commentlist reply replies respond disqus"
    ),
    Role.LIKELY_FURNITURE: _parse_name_set(
        """ad ads advert adverts advertisement advertising adsbygoogle adslot banner promo sponsor
        sponsored nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
        foot footer copyright side sidebar aside rail widget related recommended trending popular
        share sharing social newsletter subscribe signup login cookie cookies consent gdpr notice
        alert popup modal paywall"""
    ),
    Role.HEADER: _parse_name_set("header masthead"),
    Role.LIKELY_CONTENT: _parse_name_set("article content entry main post story"),
}
_LANDMARK_ROLES = (Role.ARTICLE, Role.MAIN)
_NON_CONTENT_ROLES = (Role.HEADER, Role.FURNITURE, Role.LIKELY_FURNITURE)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as `has-sidebar` and `tag-social` describe context or topic rather than role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as `c7ad3f` contain keywords only by chance.
_GENERATED_NAME_PATTERN = re.compile(r"\b[a-zA-Z]*+\d++[a-zA-Z][a-zA-Z\d]*+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """An HTML element spanning the blocks `[first, end)`.

    `style` is a hash of its tag and classes. `wraps` is true if it contains an `h1` or a landmark.
    """

    name: str
    role: Role
    style: int
    first: int
    end: int = 0
    digest: bytes = b""
    wraps: bool = False
    children: list[bytes] = field(default_factory=list)


class Outline:
    """A parsed page: all of its text blocks, and its block elements in post-order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.elements: list[Element] = []
        self._open = [Element("", Role.PLAIN, 0, 0)]
        self._block_depths = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_characters = self._muted = 0
        self._after_break = False

        position = 0
        while tag := _MARKUP_PATTERN.search(html, position):
            if tag.start() > position:
                self._text(html[position : tag.start()])
            position = tag.end()
            closing, name, attributes = tag.groups("")
            name = name.lower()
            if closing:
                self._end(name)
            elif name in _RAW_TEXT_TAGS:
                position = _END_TAG_PATTERNS[name].search(html, position).start()
            elif name:
                self._start(name, attributes)
        self._text(html[position:])
        self._close_from(1)
        self._flush()

    def _text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pending.append(text)
        self._after_break &= text.isspace()
        if self._depths["a"]:
            self._link_characters += len(text.strip())

    def _start(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            if name == "br":
                self._line_break()
            elif name == "hr":
                self._flush()
            return
        role, style = _get_role_and_style(name, attributes)
        if name in _BLOCK_TAGS:
            self._end_implied(name)
            self._flush()
            self._block_depths.append(len(self._open))
        else:
            if name == "a":
                self._end(name)
            is_link = name == "a" and "href" in attributes.lower()
            if not is_link and (name == "a" or attributes.endswith("/")):
                return
            self._muted += role in _NON_CONTENT_ROLES
        self._depths[name].append(len(self._open))
        self._open.append(Element(name, role, style, len(self.blocks)))

    def _end_implied(self, start_tag: str) -> None:
        if self._depths["p"]:
            self._close_from(self._depths["p"][-1])
        if start_tag in _IMPLIED_END_TAGS:
            sibling_depth, parent_depth = map(
                self._innermost, _IMPLIED_END_TAGS[start_tag]
            )
            if sibling_depth > parent_depth:
                self._close_from(sibling_depth)

    def _end(self, name: str) -> None:
        depth = self._innermost(HEADING_TAGS if name in HEADING_TAGS else (name,))
        # A misnested inline end tag such as `</b>` must not split a block.
        can_close_blocks = name in _BLOCK_TAGS or name == "a" or self._muted
        if depth and (can_close_blocks or depth > self._block_depths[-1]):
            self._close_from(depth)
        elif name == "p":
            self._flush()
        elif name == "br":
            self._line_break()

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._flush()
        self._text(" ")
        self._after_break = not self._muted

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            [depths[-1] for name in names if (depths := self._depths[name])], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.name in _BLOCK_TAGS:
                self._flush(sole_child=not element.children)
                self._block_depths.pop()
                if element.children:
                    self._record(element)
            else:
                self._muted -= element.role in _NON_CONTENT_ROLES
            self._depths[self._open.pop().name].pop()

    def _flush(self, sole_child: bool = False) -> None:
        """Emit the buffered text as a block. Text with sibling blocks gets its own subtree."""
        if not self._pending:
            return
        text = " ".join("".join(self._pending).split())
        if text:
            parent = (
                self._open[-1]
                if sole_child
                else Element("", Role.PLAIN, 0, len(self.blocks))
            )
            parent.children.append(text.encode())
            self.blocks.append(text)
            self.mostly_links.append(2 * self._link_characters > len(text))
            if not sole_child:
                self._record(parent)
        self._pending, self._link_characters = [], 0

    def _record(self, element: Element) -> None:
        element.end = len(self.blocks)
        element.digest = xxh3_64_digest(
            b" ".join([element.name.encode(), *element.children])
        )
        parent = self._open[self._block_depths[-1]]
        parent.children.append(element.digest)
        parent.wraps |= (
            element.wraps or element.name == "h1" or element.role in _LANDMARK_ROLES
        )
        self.elements.append(element)


@lru_cache(maxsize=4096)
def _get_role_and_style(name: str, attributes: str) -> tuple[Role, int]:
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    return _infer_role(name, values), xxh32_intdigest(
        f"{name} {values.get('class')}".encode()
    )


def _infer_role(name: str, attributes: dict[str, str]) -> Role:
    if name in ("html", "body"):
        return Role.PLAIN
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return Role.FURNITURE
    # Ignore the id of a heading or anchor, since it usually just repeats the text.
    element_id = (
        ""
        if name in HEADING_TAGS or name not in _BLOCK_TAGS
        else attributes.get("id", "")
    )
    class_and_id = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {element_id}"
    )
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", class_and_id)
        )
    }
    explicit_role = _find_matching_role(
        _EXPLICIT_ROLES, {name, attributes.get("role", "").lower()}
    )
    keyword_role = _find_matching_role(_ROLE_KEYWORDS, words)
    if keyword_role is Role.FURNITURE and name not in _BLOCK_TAGS:
        # On an inline element, a `comment` class is syntax highlighting, not a user comment.
        return explicit_role
    should_override = (
        keyword_role in (Role.FURNITURE, Role.LIKELY_FURNITURE)
        and explicit_role is Role.ARTICLE
    )
    return (
        keyword_role
        if explicit_role is Role.PLAIN or should_override
        else explicit_role
    )


def _find_matching_role(roles: dict[Role, frozenset[str]], words: set[str]) -> Role:
    return next(
        (role for role, names in roles.items() if not names.isdisjoint(words)),
        Role.PLAIN,
    )
