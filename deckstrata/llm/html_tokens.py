"""Tokenize a web page into a sequence of tag and text tokens.

Hidden and non-content elements, such as scripts, produce no tokens. An element whose markup
identifies it as boilerplate (a menu, ad, form or comment section) produces one tag token and no text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_BREAK = "\0"
BOILERPLATE = "<furniture>"

# HTML elements grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS.union(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
CONTAINERS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd",
    "dt": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Keywords in a class, id or role that indicate boilerplate, a layout wrapper or the main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
LAYOUT_WORDS = frozenset("category has layout no tag with".split())
CONTENT_WORDS = frozenset("article entry post story".split())


class Token(NamedTuple):
    """A tag with a ``kind`` such as ``</p>``, or ``count`` words that take their block's kind."""

    kind: str
    count: int
    text: str


class Page(NamedTuple):
    """A page's tokens and the span, if any, that its markup identifies as the main content."""

    tokens: list[Token]
    marked: range | None


def parse(html: str) -> Page:
    """Parse any string as HTML, tolerating malformed markup."""
    parser = _PageParser()
    parser.feed(html.replace(BLOCK_BREAK, ""))
    parser.close()
    return Page(parser.tokens, parser.marked())


@dataclass
class _Element:
    tag: str
    block: str
    is_link: bool = False
    left_out_by: str | None = None
    tokens: range = field(default=range(0))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tokens: list[Token] = []
        self._open = [_Element("", "body")]
        self._open_tags: Counter[str] = Counter()
        self._markers: list[_Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block:
            self._end("p")
            if CLOSED_BY_SIBLING.get(self._open[-1].block, "") == CLOSED_BY_SIBLING.get(
                tag
            ):
                self._end(self._open[-1].block)
        parent = self._open[-1]
        excluded_by = parent.left_out_by
        # Some sites wrap everything in a form, and some never close their menu.
        if (
            tag == "main"
            and excluded_by not in NON_CONTENT_TAGS
            or (tag, excluded_by) == ("article", "form")
        ):
            excluded_by = None
        if not excluded_by:
            excluded_by = self._begin(tag, dict(attrs), is_block)
        if tag not in VOID_TAGS:
            block = tag if is_block else parent.block
            is_link = tag == "a" or parent.is_link
            start = len(self.tokens)
            self._open.append(
                _Element(tag, block, is_link, excluded_by, range(start, start))
            )
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self._end(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        self._end(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.left_out_by:
            kind = "a" if element.is_link else element.block
            self.tokens.append(Token(kind, len(data.split()), data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._end(self._open[-1].tag)

    def marked(self) -> range | None:
        """Return the token span of the marked content, or None if it is missing or ambiguous.

        Use the only ``<article>``, or the only one with an ``<h1>``. Fall back to ``<main>`` if
        the page has no articles.
        """
        articles = [
            marker.tokens for marker in self._markers if marker.tag == "article"
        ]
        if len(articles) > 1:
            candidates = [
                span
                for span in articles
                if any(self.tokens[i].kind == "<h1>" for i in span)
            ]
        else:
            candidates = articles or [marker.tokens for marker in self._markers]
        return candidates[0] if len(candidates) == 1 else None

    def _begin(
        self, tag: str, attrs: dict[str, str | None], is_block: bool
    ) -> str | None:
        """Emit the token for an opening tag. Return the tag if its content should be excluded."""
        if tag in NON_CONTENT_TAGS or attrs and _is_hidden(attrs):
            return tag
        text = BLOCK_BREAK if is_block else " " if tag == "br" else ""
        if self._is_furniture(tag, attrs):
            self.tokens.append(Token(BOILERPLATE, 1, text))
            return tag
        self.tokens.append(Token(f"<{tag}>", 1, text))
        return None

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        if (
            tag in ("html", "body", "main")
            or self._open_tags["pre"]
            or self._open_tags["code"]
        ):
            return False
        # A header inside the content, or with a name like "post-header", holds the headline.
        in_content = self._open_tags["article"] or self._open_tags["main"]
        if tag in BOILERPLATE_TAGS and not (tag == "header" and in_content):
            return True
        for words in _attribute_words(tag, attrs):
            if in_content or words & CONTENT_WORDS:
                words.discard("header")
            if words & BOILERPLATE_WORDS and not words & LAYOUT_WORDS:
                return True
        return False

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, and any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.left_out_by:
                continue
            if element.tag in ("article", "main") and not self._open_tags[element.tag]:
                element.tokens = range(element.tokens.start, len(self.tokens))
                self._markers.append(element)
            text = BLOCK_BREAK if element.tag == element.block else ""
            self.tokens.append(Token(f"</{element.tag}>", 1, text))


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    style = (attrs.get("style") or "").lower().replace(" ", "")
    return "hidden" in attrs or "display:none" in style


def _attribute_words(tag: str, attrs: dict[str, str | None]) -> Iterator[set[str]]:
    """Yield the words of each class, role and id. Skip heading ids, which repeat the heading text."""
    for key in attrs.keys() & {"class", "role", "id"}:
        for name in (attrs[key] or "").split():
            words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            if key != "id" or tag not in HEADINGS:
                yield words
