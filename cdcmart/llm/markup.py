"""A lenient single-pass HTML parser that hashes subtrees and classifies elements by their markup."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Void elements (no end tag), document wrappers with no content of their own, and inline elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
WRAPPER_TAGS = frozenset("html head body".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rt ruby s samp small span "
    "strike strong sub sup svg time tt u var".split()
)

# Elements that make up body text.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr td th".split()
)

# Tags, ARIA roles and class or id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_STATE_PATTERN = re.compile(r"\b(?:has|with|no)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*+", re.ASCII)


@dataclass(slots=True)
class Element:
    """An HTML element spanning text nodes `first:last` of its page. Only block elements have a subtree `digest`."""

    tag: str
    first: int
    name: str = ""
    kind: str = ""
    last: int = 0
    digest: int | None = None
    holds: set[str] = field(default_factory=set)

    @property
    def is_prose(self) -> bool:
        """Whether this is a body text element with no class or id."""
        return self.tag in PROSE_TAGS and not self.name


class Page:
    """A parsed HTML page.

    `texts` lists the raw text nodes in document order, with spaces between blocks. `elements` is in post-order
    (children before parents).

    An element's `kind` is "article", "main", "header", "furniture" (boilerplate), "hidden" or empty. `holds` contains
    the kinds of its descendants, and "h1" for a headline. Unmatched end tags are ignored and missing ones are implied.
    """

    def __init__(self, source: str) -> None:
        self.texts: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._n_open = Counter()
        self._blocks: list[tuple[str, list[str]]] = [("", [])]

        text, *tokens = _MARKUP_PATTERN.split(
            _LONG_CHAR_REF_PATTERN.sub(r"&#0\1", source)
        )
        self._add_text(text)
        for closing_slash, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if tag and (tag := tag.lower()) not in WRAPPER_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close()

    def text(self, mask: Iterable[bool]) -> str:
        """Join the text nodes selected by `mask`, decoding character references and collapsing whitespace.

        Blocks remain separated by a space even when a block between them is removed.
        """
        fragments = (
            html.unescape(text)
            for text, selected in zip(self.texts, mask)
            if selected or text == " "
        )
        return " ".join("".join(fragments).split())

    def _add_text(self, text: str) -> None:
        self.texts.append(text)
        self._blocks[-1][1].append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            if tag in ("br", "hr", "p", "div"):
                self.texts.append(" ")
            return
        name, kind = _classify_element(tag, attributes)
        if tag not in INLINE_TAGS:
            while (
                open_tag := self._blocks[-1][0]
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            self._blocks.append((tag, [tag]))
            self.texts.append(" ")
        if kind == "article" and self._n_open["article"]:
            kind = "furniture"
        self._open.append(Element(tag, len(self.texts), name, kind))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.texts.append(" ")

    def _close(self) -> Element:
        element = self._open.pop()
        element.last = len(self.texts)
        self._n_open[element.tag] -= 1
        # On an article with a headline, classes like "social" or "comments-open" mean topic or state, not boilerplate.
        if (
            element.tag == "article"
            and element.kind != "hidden"
            and "h1" in element.holds
        ):
            element.kind = "article"
        self._open[-1].holds |= element.holds | {
            "h1" if element.tag == "h1" else element.kind
        }
        if element.tag not in INLINE_TAGS:
            element.digest = (
                xxhash.xxh3_64_intdigest("\0".join(self._blocks.pop()[1]).encode()) >> 1
            )
            self._blocks[-1][1].append(str(element.digest))
            self.texts.append(" ")
        self.elements.append(element)
        return element


@lru_cache(maxsize=1 << 10)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name (its classes and id) and its kind."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    name = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
    role = attrs.get("role", "").lower()
    # Ignore heading ids, which are usually generated from the heading text.
    hints = attrs.get("class", "") if tag in PROSE_TAGS and tag[0] == "h" else name
    keywords = (
        {
            word.lower()
            for word in _WORD_PATTERN.findall(_LAYOUT_STATE_PATTERN.sub("", hints))
        }
        if hints
        else ()
    )
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return name, "hidden"
    if "main" in (tag, role):
        return name, "main"
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        return name, "furniture"
    if "article" in (tag, role):
        return name, "article"
    return name, "header" if tag == "header" or "header" in keywords else ""
