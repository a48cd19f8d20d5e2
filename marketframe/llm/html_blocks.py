"""Parse an HTML page into text blocks and their enclosing elements, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags by role: candidate article containers, text block boundaries, void elements, boilerplate,
# and the open tags that each start tag implicitly closes.
CONTAINER_TAGS = _word_set("article main section div td center")
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS) | _word_set(
    "p br hr ul ol li dl dt dd table tr th caption blockquote pre figure figcaption address "
    "details summary fieldset hgroup nav header footer aside form menu dialog"
)
VOID = _word_set(
    "area base br col embed hr img input link meta source track wbr html head body"
)
BOILERPLATE_TAGS = _word_set(
    "nav header footer aside form menu dialog button select label svg template object video audio"
)
IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dt": _word_set("dt dd"),
    "dd": _word_set("dt dd"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = _word_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer contentinfo copyright sidebar complementary widget related "
    "recommended share sharing social cookie cookies consent gdpr notice alert popup modal dialog "
    "newsletter subscribe signup login ad ads advert advertisement advertising adsbygoogle sponsor "
    "sponsored promo comment comments replies respond"
)
# Prefixes of class names that describe the layout or topic rather than the element itself.
MODIFIER_KEYWORDS = _word_set("has with no without tag category")

# Matches a comment, declaration or tag, even if truncated. Captures slash, name and attributes.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End-tag patterns for raw text elements, whose content is neither parsed as markup nor rendered.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noscript")
}
# Eight digits already exceed the Unicode range, and thousands would exceed `int`'s digit limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Truncate paths to this many trailing characters to bound the cost of deep nesting.
MAX_PATH_CHARS = 300


class Element:
    """An HTML element with a normalized ``path``, such as ``/div.page/article.post``.

    Each path segment is a container's tag plus its first class or id, with digits removed.
    ``furniture`` is the nearest enclosing boilerplate element, which may be the element itself.
    """

    __slots__ = ("tag", "parent", "path", "named", "furniture", "in_link", "in_header")

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        name, markers = (
            _parse_attributes(attributes) if attributes else ("", frozenset())
        )
        self.tag = tag
        self.parent = parent
        self.named = bool(name) or tag in ("article", "section")
        if parent is None:
            self.path, self.furniture = "", None
            self.in_link = self.in_header = False
            return
        self.path = parent.path
        self.furniture = parent.furniture
        self.in_link = parent.in_link or tag == "a"
        self.in_header = parent.in_header
        if tag in CONTAINER_TAGS:
            self.path = f"{parent.path}/{tag}{name and '.'}{name}"[-MAX_PATH_CHARS:]
        if tag in HEADING_TAGS:
            self.in_header = False
        if parent.tag == "article" and (tag == "header" or markers == {"header"}):
            # Within an article's header, only headings count as article text.
            self.in_header = tag not in HEADING_TAGS
        elif tag in BOILERPLATE_TAGS or markers:
            self.furniture = self


class Page:
    """A parsed page: ``elements`` in document order, ``blocks`` as (element, text, link chars)."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element("body")], []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._holders = [self.elements[0]]
        self._texts = []
        self._linked = 0
        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position, (slash, tag, attributes) = match.end(), match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            else:
                self._start(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and self._open[-1].furniture is self._holders[-1].furniture:
            self._texts.append(unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            if self._open[-1].in_link:
                self._linked += len(self._texts[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                self._holders[-1].tag == "p" or self._holders[-1].tag in to_close
            ):
                self._end(self._holders[-1].tag)
        if tag not in VOID and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = Element(tag, attributes, self._open[-1])
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._holders.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._holders[-1]:
                self._end_block()
                self._holders.pop()

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    (self._holders[-1], text, min(self._linked, len(text)))
                )
            self._texts, self._linked = [], 0


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return the element's normalized name and the boilerplate markers in its attributes."""
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    tokenized_names = [words for name in names if (words := re.findall("[a-z]+", name))]
    element_names = [
        words for words in tokenized_names if words[0] not in MODIFIER_KEYWORDS
    ]
    markers = BOILERPLATE_KEYWORDS.intersection(
        word for words in element_names for word in words
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return "-".join(element_names[0]) if element_names else "", markers
