"""Split an HTML page into text lines, one per block element, annotated with their markup context."""

import html
import re
from collections import Counter
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES_PATTERN}"
    r"(?:(?<=/)>|>(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Matches names such as "commentList", but not generated ones such as "kAdNqP".
CAMEL_CASE_PATTERN = re.compile(r"\b[A-Za-z][a-z]+(?:[A-Z][a-z]{2,})+\b")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# These references can exceed Python's integer parsing limit, and are not valid characters anyway.
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,}")

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("li dt dd td th".split())
PROSE_TAGS = (
    HEADING_TAGS | ITEM_TAGS | frozenset("p pre blockquote figcaption caption".split())
)
BOILERPLATE_TAGS = frozenset("nav header footer aside".split())
WIDGET_TAGS = frozenset(
    "form menu dialog button select label template svg video audio object".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = (PROSE_TAGS | BOILERPLATE_TAGS).union(
    "address article body br center details dialog div dl fieldset figure form hgroup hr".split(),
    "main menu ol section summary table tbody tfoot thead tr ul".split(),
)
# Class, id and role tokens that mark the boilerplate around an article.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus foot footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Some sites wrap the whole page in a form, or name the layout container after the sidebar.
LAYOUT_KINDS = frozenset(["form", "sidebar"])
# Prefixes of state or modifier classes, such as "has-sidebar".
STATE_WORDS = frozenset("category has is no tag with without".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Page zones, from least to most likely to contain the article.
BODY, NAMED, MAIN, ARTICLE = range(4)


class ElementContext(NamedTuple):
    """Markup context that text inherits from its enclosing elements."""

    tag: str = ""
    block: str = ""
    zone: int = BODY
    is_link: bool = False
    # Page offset of the innermost boilerplate element (menu, ad, etc.), or 0 if there is none.
    furniture: int = 0
    is_margin: bool = False
    may_be_layout: bool = False


class Line(NamedTuple):
    text: str
    place: ElementContext
    is_links: bool


def extract_text_lines(page: str) -> tuple[str, list[Line]]:
    """Return the title and non-empty lines, repairing malformed HTML roughly as browsers do."""
    title, lines, fragments, link_chars, position = "", [], [], 0, 0
    stack, open_counts = [ElementContext()], Counter()

    def flush_line() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            lines.append(Line(text, line_context, 2 * link_chars > len(text)))
        fragments.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    line_context = stack[0]
    page = OVERLONG_CHAR_REF_PATTERN.sub("&#0", page) + "<br>"
    for markup in MARKUP_PATTERN.finditer(page):
        context, text = stack[-1], page[position : markup.start()]
        # Skip inline boilerplate, such as a button, without ending the line.
        if text and context.furniture == line_context.furniture:
            fragments.append(html.unescape(text))
            link_chars += len(text.strip()) * context.is_link
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if not title and (markup["raw"] or "").lower() == "title":
            title = markup["content"] or ""
        if markup["end"]:
            close_element(tag)
        elif tag and tag not in VOID_TAGS:
            if tag in BLOCK_TAGS and context.block == "p":
                close_element("p")
            if tag in ITEM_TAGS and stack[-1].block in ITEM_TAGS:
                close_element(stack[-1].block)
            if tag in BLOCK_TAGS or not markup["attributes"].endswith(
                ("'/", '"/', " /")
            ):
                stack.append(
                    _enter_element(stack[-1], tag, markup["attributes"], position)
                )
                open_counts[tag] += 1
        if tag in BLOCK_TAGS or stack[-1].furniture < line_context.furniture:
            flush_line()
            line_context = stack[-1]
    flush_line()
    return title, lines


def _enter_element(
    parent: ElementContext, tag: str, raw_attrs: str, position: int
) -> ElementContext:
    attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
    zone = parent.zone
    name_tokens = _extract_name_tokens(tag, attrs)
    if tag == "article" or "articlebody" in attrs.get("itemprop", "").replace("-", ""):
        zone = ARTICLE
    elif tag == "main" or attrs.get("role") == "main":
        return ElementContext(tag, tag, max(zone, MAIN))
    elif name_tokens & CONTENT_WORDS:
        zone = max(zone, NAMED)
    boilerplate_kinds = name_tokens & BOILERPLATE_WORDS | (
        {tag} if tag in BOILERPLATE_TAGS or tag in WIDGET_TAGS else set()
    )
    if zone >= MAIN or name_tokens & (CONTENT_WORDS - {"main"}):
        # An article's header contains its headline, so it is not boilerplate.
        boilerplate_kinds.discard("header")
    is_hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = is_hidden or bool(boilerplate_kinds)
    return ElementContext(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        zone,
        tag == "a" and "href" in attrs or parent.is_link,
        position if is_boilerplate else parent.furniture,
        is_boilerplate and tag in BOILERPLATE_TAGS or parent.is_margin,
        (
            boilerplate_kinds <= LAYOUT_KINDS and not is_hidden
            if is_boilerplate
            else parent.may_be_layout
        ),
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a lowercased dict, converting camelCase names to kebab-case."""
    if not raw_attrs.islower():
        raw_attrs = CAMEL_CASE_PATTERN.sub(
            lambda match: re.sub(r"\B(?=[A-Z])", "-", match[0]), raw_attrs
        )
    return {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the word tokens in an element's class, role, id and itemprop.

    Headings use only class and role, because their id just repeats their text. Inline elements
    yield only ad tokens, because an inline "comment" is likely part of a code snippet.
    """
    if (
        not attrs
        or tag in ("html", "body")
        or tag not in BLOCK_TAGS
        and "class" not in attrs
    ):
        return set()
    attr_keys = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    names = " ".join(attrs.get(key, "") for key in attr_keys).split()
    tokenized_names = (re.findall("[a-z]+", name) for name in names)
    tokens = {
        word
        for words in tokenized_names
        if STATE_WORDS.isdisjoint(words[:1])
        for word in words
    }
    return tokens if tag in BLOCK_TAGS else tokens & ADVERT_WORDS
