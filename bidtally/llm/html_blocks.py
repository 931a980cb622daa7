"""Split the visible text of an HTML page into blocks and classify each by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Block kinds: inside an article, inside the main region, unclassified, or boilerplate markup such as menus and ads.
ARTICLE = "a"
MAIN = "m"
PLAIN = "p"
FURNITURE = "f"
_HIDDEN = "u"

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | set(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5"
    " h6 hgroup hr li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Start tags that implicitly close an open element whose end tag is optional.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that indicate boilerplate, unless the name only describes a layout ("has-sidebar").
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_visible_blocks(html: str) -> list[tuple[str, str]]:
    """Return ``(kind, text)`` for each non-empty block in page order, with entities decoded and whitespace collapsed.

    A ``<br>`` ends a block. A ``PLAIN`` block that is mostly link text is classified as ``FURNITURE``.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas the standard library parser may raise.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent_kind: str
) -> str:
    if parent_kind == _HIDDEN or tag in _HIDDEN_TAGS:
        return _HIDDEN
    if tag in ("html", "body"):
        return parent_kind
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return _HIDDEN
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    if parent_kind != ARTICLE and "main" in (tag, attributes.get("role")):
        return MAIN
    # A header inside an article holds its title, so it is not boilerplate.
    if parent_kind == FURNITURE or (
        tag in _BOILERPLATE_TAGS and (tag, parent_kind) != ("header", ARTICLE)
    ):
        return FURNITURE
    if attributes:
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).lower()
        if _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z0-9]+", _LAYOUT_CLASS_PATTERN.sub("", attr_text))
        ):
            return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_kind
    )


class _BlockParser(HTMLParser):
    """Collects text blocks using a stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, str]] = []
        self.open = [("", PLAIN)]
        self.open_counts = Counter()
        self.parts: list[str] = []
        self.kind, self.linked = PLAIN, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.open[-1][0], ()):
            self.handle_endtag(self.open[-1][0])
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag not in _VOID_TAGS:
            self.open.append(
                (tag, _classify_element(tag, dict(attrs), self.open[-1][1]))
            )
            self.open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_counts[tag]:
            closed_tag, _ = self.open.pop()
            self.open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        kind = self.open[-1][1]
        # Skip inline boilerplate in the middle of a sentence without ending the block.
        if (
            kind == _HIDDEN
            or (self.parts and kind == FURNITURE != self.kind)
            or (not self.parts and data.isspace())
        ):
            return
        if kind != self.kind:
            self.end_block()
        self.kind = kind
        self.parts.append(data)
        self.linked += len(data.strip()) if self.open_counts["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            is_mostly_links = self.kind == PLAIN and 2 * self.linked > len(text)
            self.blocks.append((FURNITURE if is_mostly_links else self.kind, text))
        self.parts, self.linked = [], 0
