"""Parse HTML into an element tree for text extraction, inferring tags that the HTML standard makes optional."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# Element categories defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
BLOCKS = (HEADINGS | LISTS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_TABLE_FRAME = ROW_GROUPS | {"table", "tr"}
_SCOPE_BOUNDARIES = CELLS | {"caption", "object", "table", "template"}
_ITEM_SCOPE_BOUNDARIES = (BLOCKS | _SCOPE_BOUNDARIES) - {"address", "div", "p"}
_TABLE_SCOPE_BOUNDARIES = frozenset({"table", "template"})

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS | _SCOPE_BOUNDARIES),
    "li": ({"li"}, _ITEM_SCOPE_BOUNDARIES),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, _TABLE_SCOPE_BOUNDARIES),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE_BOUNDARIES)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (ROW_GROUPS, _TABLE_SCOPE_BOUNDARIES)),
}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_IGNORED = frozenset("body colgroup head html".split())

# As in browsers, elements that are nested deeper than this become siblings.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


@dataclass
class Element:
    """An HTML element with its attributes and children (elements or text nodes)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def _parse_declarations(css: str) -> dict[str, str]:
    pairs = (
        declaration.partition(":")
        for declaration in css.lower().replace("!important", "").split(";")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


def _top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield (selector, declarations) pairs, skipping rules nested in at-rules such as `@media`."""
    depth, selectors = 0, ""
    parts = re.split("([{}])", _CSS_COMMENT.sub("", css))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield from ((selector.strip(), text) for selector in selectors.split(","))
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


class Page:
    """A parsed page: the element tree under `root` and its CSS rules. Accepts any string without raising."""

    def __init__(self, markup: str):
        self.root = Element("body")
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        self._rules: dict[str, dict[str, str]] = {}
        self._read(re.sub("\r\n?", "\n", markup.removeprefix("﻿").replace("\0", "")))

    def style(self, element: Element) -> dict[str, str]:
        """Resolve an element's CSS by applying defaults, then tag, class and id rules, then its inline `style`."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return {"display": "none"}
        style = self._rules.get(tag, {})
        if attributes:
            selectors = [f".{name}" for name in attributes.get("class", "").split()] + [
                f"#{attributes.get('id', '')}"
            ]
            for selector in selectors:
                style = (
                    style
                    | self._rules.get(selector, {})
                    | self._rules.get(tag + selector, {})
                )
            if "style" in attributes:
                style = style | _parse_declarations(attributes["style"])
        return style

    def _read(self, markup: str) -> None:
        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if not tag or tag in _IGNORED:
                continue
            if match["closing"]:
                self._end(tag)
                continue
            self._start(tag, match["attributes"])
            if tag in _RAW_TEXT and self._open[-1].tag == tag:
                end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                    markup, position
                )
                self._add_raw_text(tag, markup[position : end_match.start()])
                position = end_match.start()
        self._add_text(markup[position:])

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            for selector, declarations in _top_level_rules(text):
                self._rules.setdefault(selector, {}).update(
                    _parse_declarations(declarations)
                )
        else:
            self._attach(_unescape(text) if tag == "textarea" else text)

    def _add_text(self, text: str) -> None:
        if text and not (self._open[-1].tag in _TABLE_FRAME and text.isspace()):
            self._attach(_unescape(text))

    def _attach(self, child: Element | str) -> None:
        """Append to the innermost open element. Table content outside a cell is foster-parented before the table."""
        parent = self._open[-1]
        if parent.tag in _TABLE_FRAME and (
            isinstance(child, str) or child.tag not in _TABLE_PARTS
        ):
            siblings = self._open[self._innermost({"table"}, ()) - 1].children
            siblings.insert(len(siblings) - 1, child)
        else:
            parent.children.append(child)

    def _push(self, element: Element) -> None:
        self._attach(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _innermost(self, tags, scope_boundaries) -> int | None:
        """Return the depth of the innermost open element matching `tags`, or None if there is none in scope."""
        if any(self._open_tags[tag] for tag in tags):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    return depth
                if self._open[depth].tag in scope_boundaries:
                    break
        return None

    def _close_from(self, depth: int | None) -> None:
        while depth and len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _TABLE_PARTS:
            container_depth = self._innermost(_TABLE_FRAME, {"template"})
            if not container_depth:
                return
            self._close_from(container_depth + 1)
        else:
            self._close_from(MAX_DEPTH)
        if tag in _IMPLIED_END_TAGS:
            self._close_from(self._innermost(*_IMPLIED_END_TAGS[tag]))
        if tag == "table":
            self._close_from(self._innermost({"table"}, _SCOPE_BOUNDARIES))
        if tag in BLOCKS:
            self._close_from(self._innermost({"p"}, _SCOPE_BOUNDARIES))
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if (tag == "tr" or tag in CELLS) and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr"))

        pairs = reversed(_ATTRIBUTE.findall(attribute_text))
        self._push(
            Element(tag, {name.lower(): "".join(value) for name, *value in pairs})
        )
        in_foreign_content = self._open_tags["svg"] or self._open_tags["math"]
        if tag in _VOID or (in_foreign_content and attribute_text.endswith("/")):
            self._close_from(len(self._open) - 1)

    def _end(self, tag: str) -> None:
        if tag == "br" or (
            tag == "p" and not self._innermost({"p"}, _SCOPE_BOUNDARIES)
        ):
            self._attach(Element(tag))
        elif tag == "template":
            self._close_from(self._innermost({tag}, ()))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close_from(self._innermost({tag}, _TABLE_SCOPE_BOUNDARIES))
        elif tag in BLOCKS or tag in _HIDDEN_TAGS:
            self._close_from(
                self._innermost(
                    HEADINGS if tag in HEADINGS else {tag}, _SCOPE_BOUNDARIES
                )
            )
        elif depth := self._innermost({tag}, _SCOPE_BOUNDARIES):
            if any(element.tag in BLOCKS for element in self._open[depth:]):
                # Misnested tags, e.g. `<b><p>one</b> two`: close the inline element and leave the block open.
                self._open_tags[self._open.pop(depth).tag] -= 1
            else:
                self._close_from(depth)


def _unescape(text: str) -> str:
    # Replace oversized numeric references: Python rejects thousands of digits, and code points need at most seven.
    return html.unescape(re.sub(r"&#\d{32,};?", "�", text)) if "&" in text else text
