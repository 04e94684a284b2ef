"""Lenient single-pass HTML tokenizer that emits tags and text nodes along with their element context."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_PADDED_REFERENCE = re.compile(r"&#0+(?=[0-9])")
# These references are far outside the Unicode range and may exceed Python's digit limit for parsing integers.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_WORD_CHARACTER = re.compile(r"\w")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe a wrapper, not the element's own purpose.
_STATE_NAME = re.compile(
    r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*|comments-(?:open|closed)"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote br caption dd dl dt figcaption figure li ol p pre table tbody td th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas dialog object select svg template video".split()
)
_PARAGRAPH_CHILD_TAGS = INLINE_TAGS | VOID_TAGS | {"button", "select", "svg"}
_NEVER_BOILERPLATE_TAGS = frozenset("body html main".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Keywords in a class, id or role that indicate user comments or other boilerplate.
_COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Reasons to flag an element as boilerplate, weakest first. A form may contain an article, and a header its headline.
NO_GROUND, FORM, HEADER, LIKELY, CERTAIN = range(5)
_MENU_LINK_THRESHOLD = 3
# A content wrapper's prose must exceed this many characters and this multiple of the otherwise visible prose.
_WRAPPED_CHARACTERS, _WRAPPED_TO_SHOWN = 60, 4


class ElementContext(NamedTuple):
    """An open element and the context its descendants inherit.

    ``furniture`` is the strongest reason to exclude it as boilerplate. ``article`` is the id of the innermost article
    element, or 0. ``containers`` holds the ids of enclosing elements that are neither inline nor prose, innermost last.
    """

    tag: str = ""
    furniture: int = NO_GROUND
    in_main: bool = False
    article: int = 0
    kind: str = "loose"
    containers: tuple[int, ...] = (0,)


class Token(NamedTuple):
    """A tag name, or a text node with its character references decoded."""

    tag: str
    text: str
    place: ElementContext


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(
        _HUGE_REFERENCE.sub("\ufffd", _PADDED_REFERENCE.sub("&#", text))
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)}
        if raw_attrs
        else {}
    )


def _build_child_context(
    parent: ElementContext, tag: str, role: str | None, reason: int, node_id: int
) -> ElementContext:
    _, inherited_reason, in_main, article_id, kind, containers = parent
    if "main" in (tag, role):
        inherited_reason, in_main = NO_GROUND, True
    elif "article" in (tag, role):
        inherited_reason = NO_GROUND if inherited_reason == FORM else inherited_reason
        article_id = node_id
    elif tag in HEADING_TAGS and inherited_reason == HEADER and (in_main or article_id):
        inherited_reason = NO_GROUND
    if role == "link":
        kind = "link"
    elif tag == "h1":
        kind = "headline"
    elif tag in PROSE_TAGS:
        kind = "prose" if kind == "loose" else kind
    elif tag not in INLINE_TAGS:
        containers = (*containers[-3:], node_id)
    return ElementContext(
        tag, max(inherited_reason, reason), in_main, article_id, kind, containers
    )


def _get_boilerplate_reason(tag: str, attrs: dict[str, str], in_code: bool) -> int:
    """Return the element's own boilerplate reason. Ignore class, id and role on headings and in highlighted code."""
    if tag in _NEVER_BOILERPLATE_TAGS:
        return NO_GROUND
    keywords, hidden = set(), False
    if attrs:
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        hidden = hidden or _HIDING_STYLE.search(attrs.get("style", ""))
        if tag not in HEADING_TAGS and not (in_code and tag in INLINE_TAGS):
            names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            keywords = {
                word.lower() for word in _NAME_PARTS.findall(_STATE_NAME.sub("", names))
            }
    if hidden or tag in _WIDGET_TAGS or keywords & _COMMENT_NAMES:
        return CERTAIN
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES:
        return LIKELY
    if tag == "header" or "header" in keywords:
        return HEADER
    return FORM if tag == "form" else NO_GROUND


class _OpenElement(NamedTuple):
    """An open element, with its own boilerplate reason and the tokenizer's counters at its start tag."""

    place: ElementContext
    ground: int = NO_GROUND
    start: int = 0
    links: int = 0
    texts: int = 0


class _HtmlTokenizer:
    """Parses a page into ``tokens``. Elements starting at the indices in ``wrappers`` are not flagged as boilerplate.

    ``doubtful`` holds the token spans flagged only because of a name, a form or a missing end tag.
    ``links`` and ``texts`` count the link and non-link text nodes outside boilerplate.
    """

    def __init__(self, page: str, wrappers: Collection[int] = ()):
        self.tokens = []
        self.doubtful = []
        self.menus = []
        self.wrappers = wrappers
        self.stack = [_OpenElement(ElementContext())]
        self.open_tags = Counter()
        self.links = self.texts = position = 0
        for match in _MARKUP.finditer(page):
            if match.start() > position:
                self._text(page[position : match.start()])
            position, (_, is_end_tag, tag, raw_attrs) = match.end(), match.groups()
            if is_end_tag:
                self.tokens.append(Token(tag.lower(), "", self._close(tag.lower())))
            elif tag:
                self._open(tag.lower(), raw_attrs)
        if position < len(page):
            self._text(page[position:])
        self.doubtful += [
            slice(unclosed.start, len(self.tokens))
            for unclosed in self.stack
            if unclosed.ground
        ]
        for menu_span in self.menus:
            self._hide(menu_span)

    def _text(self, raw_text: str) -> None:
        text = _decode_entities(raw_text)
        context = self.stack[-1].place
        self.tokens.append(Token("", text, context))
        if not context.furniture and _WORD_CHARACTER.search(text):
            self.links += context.kind == "link"
            self.texts += context.kind != "link"

    def _open(self, tag: str, raw_attrs: str) -> None:
        if tag not in _PARAGRAPH_CHILD_TAGS:
            self._close("p")
        if (
            tag == "a"
            or tag in _IMPLICITLY_CLOSED_TAGS
            and self.stack[-1].place.tag == tag
        ):
            self._close(tag)
        start = len(self.tokens)
        attrs = _parse_attributes(raw_attrs)
        in_code = bool(self.open_tags.get("code") or self.open_tags.get("pre"))
        reason = (
            NO_GROUND
            if start in self.wrappers
            else _get_boilerplate_reason(tag, attrs, in_code)
        )
        role = "link" if tag == "a" and "href" in attrs else attrs.get("role")
        context = _build_child_context(
            self.stack[-1].place, tag, role, reason, start + 1
        )
        if tag not in VOID_TAGS and not (
            raw_attrs.endswith("/") and (tag == "svg" or self.open_tags["svg"])
        ):
            self.stack.append(
                _OpenElement(context, reason, start, self.links, self.texts)
            )
            self.open_tags[tag] += 1
        self.tokens.append(Token(tag, "", context))

    def _close(self, tag: str) -> ElementContext:
        """Close the innermost matching element and its descendants. Record link-only lists and divs as menus."""
        while self.open_tags[tag]:
            context, reason, start, links, texts = self.stack.pop()
            self.open_tags[context.tag] -= 1
            if (
                self.texts == texts
                and self.links - links >= _MENU_LINK_THRESHOLD
                and context.tag in ("div", "ol", "ul")
            ):
                while self.menus and self.menus[-1].start > start:
                    self.menus.pop()
                self.menus.append(slice(start, len(self.tokens)))
                self.links = links
            is_explicit_boilerplate = context.tag == tag and (
                tag in _BOILERPLATE_TAGS or tag == "header"
            )
            if reason and not is_explicit_boilerplate:
                self.doubtful.append(slice(start, len(self.tokens)))
            if context.tag == tag:
                return context
        return self.stack[-1].place

    def _hide(self, menu_span: slice) -> None:
        menu_tokens = self.tokens[menu_span]
        hidden_context = menu_tokens[0].place._replace(furniture=CERTAIN, kind="link")
        self.tokens[menu_span] = [
            t if t.place.furniture else t._replace(place=hidden_context)
            for t in menu_tokens
        ]


def _find_content_wrappers(
    tokens: list[Token], candidate_spans: list[slice]
) -> set[int]:
    """Return the start indices of candidate spans that contain most of the page's prose and a headline or article."""
    prose_sizes = [
        len(text.strip()) * (ctx.furniture < CERTAIN and ctx.kind != "link")
        for _, text, ctx in tokens
    ]
    visible_size = sum(
        size for size, token in zip(prose_sizes, tokens) if not token.place.furniture
    )
    threshold = max(
        _WRAPPED_CHARACTERS, _WRAPPED_TO_SHOWN * visible_size, sum(prose_sizes) / 2
    )
    if sum(prose_sizes) <= threshold:
        return set()
    is_content = (
        bool(size and (ctx.article or ctx.kind == "headline"))
        for size, (*_, ctx) in zip(prose_sizes, tokens)
    )
    prose_cumsum, content_cumsum = (
        list(accumulate(values, initial=0)) for values in (prose_sizes, is_content)
    )
    return {
        span.start
        for span in candidate_spans
        if prose_cumsum[span.stop] - prose_cumsum[span.start] > threshold
        and content_cumsum[span.stop] > content_cumsum[span.start]
    }


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page into tags and text, skipping comments, scripts and styles. Tolerates missing and stray end tags.

    If suspected boilerplate wraps the article, as ``class="sidebar-right"`` may, the page is tokenized a second time.
    """
    tokenizer = _HtmlTokenizer(page)
    wrappers = _find_content_wrappers(tokenizer.tokens, tokenizer.doubtful)
    return _HtmlTokenizer(page, wrappers).tokens if wrappers else tokenizer.tokens


def visible_text(tokens: list[Token]) -> str:
    """Return the non-boilerplate text, with whitespace collapsed and blocks separated by a single space."""
    visible = (
        token
        for token in tokens
        if token.tag not in INLINE_TAGS and (token.tag or not token.place.furniture)
    )
    return " ".join(
        "".join(" " if token.tag else token.text for token in visible).split()
    )
