"""Extract text lines from HTML, with blank lines marking structural boundaries."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

BOX_TAGS = frozenset("article div main section".split())
CONTAINER_TAGS = BOX_TAGS | frozenset(
    "aside body center details dl fieldset figure footer form header nav ol table ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd dt figcaption hr li p pre summary td th tr".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and words in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script search select "
    "style svg template textarea title video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
# Words that distinguish a site header from an article header.
SITE_WORDS = frozenset("global site top".split())
# Modifiers such as has-sidebar or tag-cookies describe the content and do not imply boilerplate.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile(
    r"(?:(?<![^\W_])|(?<=[a-z])(?=[A-Z]))(?:[A-Z]?[a-z]++|[A-Z]++)(?!\d+[a-z])"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

PAGE, MAIN, ARTICLE = range(3)
BLANK_LINES_AROUND_ARTICLE = 10
# Longer than a typical site name and tagline.
MIN_WRAPPER_CHARS = 200


class Line(NamedTuple):
    """The text of one block, weighted by the number of characters that count as main content.

    `box` identifies the nearest enclosing BOX_TAGS element, and `style` is a hash of the tags,
    classes, ids and roles of all such ancestors. `scope` is ARTICLE or MAIN if the markup places
    the block in one of those sections, and PAGE otherwise.
    """

    text: str = ""
    weight: int = 0
    is_headline: bool = False
    box: int = 0
    style: int = 0
    scope: int = PAGE


class _Element(NamedTuple):
    tag: str = ""
    is_furniture: bool = False
    scope: int = PAGE
    block: str = ""
    box: int = 0
    style: int = 0


def extract_text_lines(html: str) -> list[Line]:
    """Return one line per text block, plus a blank line per container tag outside an article.

    A BOX_TAGS element whose style differs from the previous one adds a second blank line, and a
    scope change adds BLANK_LINES_AROUND_ARTICLE. Link text has no weight outside an article.

    Boilerplate text is dropped. A form or BOX_TAGS element that only looks like boilerplate is
    treated as a page wrapper and kept if dropping it would lose the headline and most of the text.
    """
    html = OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)
    first_pass = _PageTextParser().read(html)
    wrapper_ids = first_pass.mistaken_frames()
    return (
        _PageTextParser(wrapper_ids).read(html).lines
        if wrapper_ids
        else first_pass.lines
    )


class _PageTextParser(HTMLParser):
    """Parser for a single pass over a page.

    Elements get sequential IDs as they open. Those in `wrapper_ids` are treated as content.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._frames = wrapper_ids
        self._elements = self._headlines = self._chars = 0
        self._suspects_by_depth: dict[int, tuple[int, int, int]] = {}
        self._chars_around_headline: dict[int, int] = {}
        self._scope = PAGE
        self._open = [_Element()]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = self._anchor_is_link = False
        self._closed_style = 0

    def read(self, html: str) -> _PageTextParser:
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_line()
        return self

    def mistaken_frames(self) -> set[int]:
        """Return the IDs of page wrappers misclassified as boilerplate, if no headline remains."""
        if any(line.is_headline for line in self.lines):
            return set()
        min_chars = max(self._chars / 2, MIN_WRAPPER_CHARS)
        return {
            element_id
            for element_id, chars in self._chars_around_headline.items()
            if chars > min_chars
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = self._open[-1].block
        if (block == "p" and tag in BLOCK_TAGS) or (
            block == tag and tag in IMPLICITLY_CLOSED_TAGS
        ):
            self.handle_endtag(block)
        elif tag == "a":
            self.handle_endtag(tag)
            self._anchor_is_link = "href" in dict(attrs)
        parent = self._open[-1]
        if not parent.is_furniture:
            self._pass_tag(tag, parent)
        if tag in VOID_TAGS:
            return
        self._elements += 1
        self._headlines += tag == "h1"
        in_code = bool(self._depths["pre"] or self._depths["code"])
        is_content = in_code or self._elements in self._frames
        element = _build_element(tag, dict(attrs), parent, len(self.lines), is_content)
        if element.is_furniture and (tag in BOX_TAGS or tag == "form"):
            self._suspects_by_depth[len(self._open)] = (
                self._elements,
                self._headlines,
                self._chars,
            )
        if (
            tag in BOX_TAGS
            and element.style != self._closed_style
            and not parent.is_furniture
        ):
            self._pass_tag(tag, parent)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close an element the way browsers do.

        Any heading end tag closes the open heading, and an inline end tag leaves nested blocks open.
        """
        current = self._open[-1]
        if tag in HEADING_TAGS and current.block in HEADING_TAGS:
            tag = current.block
        if not self._depths[tag]:
            if tag in ("br", "p") and not current.is_furniture:
                self._pass_tag(tag, current)
        elif tag in BLOCK_TAGS or tag == current.tag or current.is_furniture:
            for _ in range(self._depths[tag][-1], len(self._open)):
                self._close_innermost()
        else:
            depth = self._depths[tag].pop()
            self._open[depth] = self._open[depth]._replace(tag="")

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag not in ("a", "script", "style"):
            self._chars += len(data.strip())
        if not current.is_furniture:
            self._texts.append(data)
            self._after_break &= data.isspace()
            if self._depths["a"] and self._anchor_is_link and current.scope != ARTICLE:
                self._link_chars += len(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![` as the start of a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self) -> None:
        parent, closed = self._open[-2:]
        if not (parent.is_furniture and closed.is_furniture):
            self._pass_tag(closed.tag, parent)
        self._open.pop()
        if closed.tag:
            self._depths[closed.tag].pop()
        self._closed_style = closed.style
        if wrapper_candidate := self._suspects_by_depth.pop(len(self._open), None):
            element_id, headlines_before, chars_before = wrapper_candidate
            if self._headlines > headlines_before:
                self._chars_around_headline[element_id] = self._chars - chars_before

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            current = self._open[-1]
            weight = max(len(text) - self._link_chars, 0)
            if current.scope != self._scope:
                self.lines += [Line()] * BLANK_LINES_AROUND_ARTICLE
                self._scope = current.scope
            context = current.box, current.style, current.scope
            self.lines.append(Line(text, weight, current.block == "h1", *context))
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _pass_tag(self, tag: str, parent: _Element) -> None:
        """Emit the whitespace, line break or blank lines implied by a tag.

        A single `<br>` becomes a space. A second consecutive one, or any block tag, ends the line.
        """
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag in CONTAINER_TAGS and parent.scope != ARTICLE:
            n_blank_lines = BLANK_LINES_AROUND_ARTICLE if tag == "article" else 1
            self.lines += [Line()] * n_blank_lines


def _build_element(
    tag: str,
    attrs: dict[str, str | None],
    parent: _Element,
    line_no: int,
    is_content: bool,
) -> _Element:
    element = parent._replace(tag=tag, block=tag if tag in BLOCK_TAGS else parent.block)
    # Ignore a heading's id: it is a slug of the heading text and can contain any word.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attrs.get(attr) or "" for attr in name_attrs)
    if tag in BOX_TAGS:
        style_hash = zlib.crc32(
            re.sub(r"\d", "", f"{tag} {names}").encode(), parent.style
        )
        element = element._replace(box=line_no, style=style_hash)
    if tag == "main" or attrs.get("role") == "main":
        return element._replace(is_furniture=False, scope=max(parent.scope, MAIN))
    if parent.is_furniture or tag in ("html", "body"):
        return element

    words = set(
        map(str.lower, NAME_WORD_PATTERN.findall(MODIFIER_NAME_PATTERN.sub("", names)))
    )
    is_likely_boilerplate = (
        tag == "form"
        or (parent.scope == PAGE and "header" in (tag, *names.split()))
        or (
            "header" in words
            and not SITE_WORDS.isdisjoint(words)
            and parent.scope == PAGE
        )
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or attrs.get("role") == "search"
        or attrs.get("aria-hidden") == "true"
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or (is_likely_boilerplate and not is_content)
        or "hidden" in attrs
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    )
    if is_boilerplate and tag not in BLOCK_TAGS:
        # A block nested in inline boilerplate (e.g. a button) must not close the enclosing
        # paragraph, or it would no longer be classified as boilerplate.
        element = element._replace(block="")
    scope = ARTICLE if tag == "article" else parent.scope
    return element._replace(is_furniture=is_boilerplate, scope=scope)
