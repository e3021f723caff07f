"""Convert the standard library's HTML parser events into one line of text per block, without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: void (no content), ignored (no visible text), container (groups blocks) and block (ends a line).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        """address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure footer header hgroup
    hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)

# Markup that identifies boilerplate around the article: tags, ARIA roles, and keywords in classes and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_MARKERS = frozenset("banner header masthead topbar".split())

# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# Matches the words in "side-bar", "cookieNotice" or "ad2", but not letters inside a generated name such as "c7ad3f".
_NAME_TOKEN_PATTERN = re.compile(
    r"(?:[A-Z][a-z]++|(?<![A-Za-z0-9])(?:[a-z]++|[A-Z]++))(?=[0-9]{0,2}(?![a-z0-9]))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Region:
    """A container or boilerplate element spanning the lines from ``first`` to ``end`` (exclusive).

    Siblings with the same tag and class share a ``family``. ``declared`` is ``article`` or ``main`` if marked as such.
    """

    first: int
    parent: "Region | None" = None
    family: tuple = ()
    declared: str | None = None
    is_header: bool = False
    end: int = 0
    has_headline: bool = False
    has_main: bool = False


class Line(NamedTuple):
    """A block's text, with the tag count since the previous line. ``furniture`` is its boilerplate region, if any."""

    text: str
    tags: int
    link_chars: int
    block: str
    container: Region
    furniture: Region | None

    @property
    def family(self) -> tuple:
        """Grouping key for lines in similar sibling containers. Separates direct container text from paragraph text."""
        return (
            self.container.family,
            self.block in _CONTAINER_TAGS and not self.container.declared,
        )


class _ElementContext(NamedTuple):
    """The parser state inside an open element."""

    tag: str
    block: str
    container: Region
    furniture: Region | None
    is_unseen: bool
    is_link: bool


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if attributes and tag not in ("html", "body", "main") and tag not in HEADING_TAGS:
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        )
        markers |= _BOILERPLATE_ROLES & {attributes.get("role")}
    return markers


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _LineParser(HTMLParser):
    """Tracks only open elements. An end tag also closes unclosed descendants, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._scopes = [_ElementContext("", "body", Region(0), None, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
            block = self._scopes[-1].block
            if tag != "br" and (
                block == "p" or block == tag and tag in ("li", "dd", "dt", "td", "th")
            ):
                self._close(block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._scopes.append(
                self._scope_of(tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._tags += 1
            self._close(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if scope.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base parser raises on all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the buffered markup so it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._scopes[-1].is_unseen:
            self._close(self._scopes[-1].tag)
        self._end_line()
        self._close("")

    def _scope_of(self, tag: str, attributes: dict[str, str]) -> _ElementContext:
        _, block, container, boilerplate, is_hidden, is_link = self._scopes[-1]
        markers = _boilerplate_markers(tag, attributes)
        is_block = tag in _BLOCK_TAGS
        if block == "pre" or container.declared and markers == {"header"}:
            markers = frozenset()
        if (
            is_hidden
            or tag in _IGNORED_TAGS
            or markers
            and not is_block
            or attributes
            and _is_hidden(attributes)
        ):
            return _ElementContext(
                tag, tag if is_block else "", container, boilerplate, True, is_link
            )
        if markers:
            boilerplate = Region(
                len(self.lines), is_header=not markers.isdisjoint(_HEADER_MARKERS)
            )
        if tag in _CONTAINER_TAGS:
            role = (
                "article"
                if attributes.get("itemprop") == "articleBody"
                else attributes.get("role")
            )
            content_role = next(
                (name for name in ("article", "main") if name in (tag, role)), None
            )
            if boilerplate and content_role == "main":
                boilerplate.has_main = True
            if (
                not container.declared
                or container.declared == "main"
                and content_role == "article"
            ):
                container = Region(
                    len(self.lines),
                    container,
                    (container, tag, attributes.get("class")),
                    content_role,
                )
        if tag == "h1":
            container.has_headline = True
            if boilerplate:
                boilerplate.has_headline = True
        is_link = tag == "a" and "href" in attributes or is_link and not is_block
        return _ElementContext(
            tag, tag if is_block else block, container, boilerplate, False, is_link
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            if self._scopes[-1].tag in _BLOCK_TAGS:
                self._end_line()
            scope = self._scopes.pop()
            self._open[scope.tag] -= 1
            scope.container.end = len(self.lines)
            if scope.tag == tag:
                return

    def _end_line(self) -> None:
        scope = self._scopes[-1]
        if scope.is_unseen or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    link_chars,
                    scope.block,
                    scope.container,
                    scope.furniture,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.lines
