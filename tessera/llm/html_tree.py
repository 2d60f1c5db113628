"""A small, forgiving HTML reader: elements, the shapes of their subtrees, and their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

#: Comments and declarations; elements whose content is not markup; tags; a tag cut off by the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Elements that end an open element of the same kind, and the elements beyond which they don't look.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"},
            "option": {"select"}}
#: What names an element that is never part of an article: its tag, or a word of its class, id or role.
CHROME_TAGS = frozenset("head nav footer aside form button select dialog svg object".split())
CHROME = ("ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|gdpr|notice|notification|popup|"
          "modal|sidebar|menu|navbar|navigation|breadcrumbs?|comments?|disqus|share|social|newsletter|subscribe|related|"
          "complementary|contentinfo")
CHROME_WORDS = re.compile(rf"(?:^|[\s_-])(?:{CHROME})(?:$|[\s_-])", re.I)
#: Within an article only whole names count, those of readers' comments and compounds such as "share-buttons",
#: as the article's own parts can be called "share-price" or "notice-text".
CHROME_NAMES = re.compile(
    rf"(?:^|\s)(?:{CHROME})(?:[_-]+(?:area|bar|box|buttons?|container|form|inner|links?|list|posts?|section|signup|slot|"
    r"unit|widget|wrap|wrapper))*(?:$|\s)|(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
#: Names of readers' comments, whose posts are often ``article`` elements.
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
#: Elements that hold an article only if it is marked as one.
NEVER_WRAPPERS = (CHROME_TAGS | {"header"}) - {"form"}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page(NamedTuple):
    """Elements in page order; each text belongs to one element."""

    tags: list[str]
    names: list[str]
    parents: list[int]
    texts: list[tuple[int, str]]


def read_page(html: str) -> Page:
    """Elements and texts of a page; missing end tags are filled in, surplus ones ignored."""
    tags, names, parents, texts = ["#page"], [""], [-1], []
    path, at = [0], 0
    open_tags: Counter[str] = Counter()

    def close(tag: str, within: set[str] | frozenset[str]) -> None:
        if not open_tags[tag]:  # so that surplus end tags cost nothing, however many elements are open
            return
        for depth in range(len(path) - 1, 0, -1):
            if tags[path[depth]] == tag:
                open_tags.subtract(tags[i] for i in path[depth:])
                del path[depth:]
                return
            if tags[path[depth]] in within:
                return

    for found in MARKUP.finditer(html):
        if found.start() > at:
            texts.append((path[-1], html[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((path[-1], " "))
        if found["end"]:
            close(tag, frozenset())
            continue
        if tag not in INLINE and tag not in VOID:
            close("p", {"article", "section", "div", "td", "li", "body", "blockquote"})
        if tag in SIBLINGS:
            close(tag, SIBLINGS[tag])
        if tag not in VOID:
            tags.append(tag)
            names.append(" ".join(filter(None, (x for m in NAMES.findall(found["attributes"]) for x in m))))
            parents.append(path[-1])
            path.append(len(tags) - 1)
            open_tags[tag] += 1
    if at < len(html):
        texts.append((path[-1], html[at:]))
    return Page(tags, names, parents, texts)


def shapes(page: Page) -> list[int]:
    """A hash for each element's subtree: tags and names, without texts; like siblings count once."""
    below: list[list[int]] = [[] for _ in page.tags]
    found = [0] * len(page.tags)
    for i in range(len(page.tags) - 1, -1, -1):
        children = sorted(set(below[i]))
        found[i] = crc32(f"{page.tags[i]} {page.names[i]} {children}".encode())
        if i:
            below[page.parents[i]].append(found[i])
    return found


def worded_shapes(page: Page, shape: list[int]) -> list[int]:
    """A hash for each element's subtree that covers its words too, white space aside."""
    own: list[list[str]] = [[] for _ in page.tags]
    for i, text in page.texts:
        own[i].append(text)
    below: list[list[int]] = [[] for _ in page.tags]
    found = [0] * len(page.tags)
    for i in range(len(page.tags) - 1, -1, -1):
        words = crc32(f"{' '.join(''.join(own[i]).split())} {below[i]}".encode())
        found[i] = shape[i] << 31 | words >> 1
        if i:
            below[page.parents[i]].append(words)
    return found


def landmarks(page: Page) -> set[int]:
    """The ``main`` elements, or else the ``article`` elements that are not readers' comments."""
    main = {i for i, tag in enumerate(page.tags) if tag == "main"}
    return main or {i for i, tag in enumerate(page.tags) if tag == "article" and not any(
        COMMENT_WORDS.search(page.names[above]) for above in path_to(page, i) if page.tags[above] not in ("html", "body"))}


def path_to(page: Page, i: int) -> Iterator[int]:
    """An element and all that enclose it, from the inside out."""
    while i >= 0:
        yield i
        i = page.parents[i]


def below(page: Page, tops: set[int]) -> list[bool]:
    """Which elements are one of ``tops`` or within one."""
    found = [False] * len(page.tags)
    for i in range(len(found)):
        found[i] = i in tops or (i > 0 and found[page.parents[i]])
    return found


def text_blocks(page: Page) -> dict[int, int]:
    """How much text each element holds in itself and its own paragraphs."""
    held: dict[int, int] = {}
    block = list(range(len(page.tags)))  # the innermost element around each that isn't inline
    for i, tag in enumerate(page.tags):
        if tag in INLINE:
            block[i] = block[page.parents[i]]
    for i, text in page.texts:
        i = block[i]
        i = page.parents[i] if page.tags[i] == "p" else i
        held[i] = held.get(i, 0) + len(text.strip())
    return held


def article(page: Page) -> list[bool]:
    """Which elements hold the article or are part of it, so that no template rule takes them.

    That is each ``article`` or ``main`` element, or else the element with the most text in its
    own paragraphs.
    """
    main = landmarks(page)
    if main:
        main |= {i for i, tag in enumerate(page.tags) if tag == "article"}
    else:
        held = text_blocks(page)
        main = {max(held, key=held.get)} if held else {0}
    kept = [False] * len(page.tags)
    for i in range(len(kept)):
        kept[i] = i in main or (i > 0 and kept[page.parents[i]])
    for i in main:
        for above in path_to(page, i):
            kept[above] = True
        # the ancestors hold the article; their other children are judged on their own
    return kept


def furniture(page: Page, inside: list[bool]) -> list[bool]:
    """Which elements are named as page furniture and don't enclose the article.

    Layout wrappers often carry such a name too ("has-sidebar"). While one text block below a
    named element is longer than all text outside such elements, the outermost of them is a wrapper.
    Where ``main`` or ``article`` elements exist, only their texts are compared. Readers' comments can
    be longer than an article, so an element named after them is a wrapper only around a main heading.
    """
    marks, held = landmarks(page), text_blocks(page)
    in_article = below(page, marks)
    named = [i > 0 and (tag in CHROME_TAGS or (tag == "header" and not inside[i])
                        or (tag not in ("html", "body", "article", "main")
                            and bool((CHROME_NAMES if in_article[i] else CHROME_WORDS).search(page.names[i]))))
             for i, tag in enumerate(page.tags)]
    marks = {i for i in marks if not any(named[above] for above in path_to(page, i))} or marks
    headed = {above for i, tag in enumerate(page.tags) if tag == "h1" or i in marks for above in path_to(page, i)}
    leaf = [tag in NEVER_WRAPPERS or (named[i] and i not in headed and bool(COMMENT_WORDS.search(page.names[i])))
            for i, tag in enumerate(page.tags)]
    while True:
        outermost, within, never = [0] * len(named), [not marks] * len(named), [False] * len(named)
        for i in range(1, len(named)):
            above = page.parents[i]
            outermost[i] = outermost[above] or (i if named[i] else 0)
            within[i] = within[above] or i in marks
            never[i] = (never[above] or leaf[i]) and i not in marks
        free = sum(size for i, size in held.items() if within[i] and not outermost[i])
        size, block = max(((size, i) for i, size in held.items() if within[i] and outermost[i] and not never[i]),
                          default=(0, 0))
        if size <= free:
            return named
        named[outermost[block]] = False


def text_without(page: Page, templates: frozenset[int]) -> str:
    """Text of a page without template subtrees and elements named as page furniture.

    Where ``main`` or ``article`` elements mark the article, nothing outside them is text.
    """
    inside, shape, marks = article(page), shapes(page), landmarks(page)
    marked = below(page, marks or {0})
    if not marks:  # what is the article is a guess then, so only what repeats word for word is template
        shape = worded_shapes(page, shape)
    named = furniture(page, inside)
    dropped = [False] * len(page.tags)
    for i in range(1, len(dropped)):
        dropped[i] = dropped[page.parents[i]] or named[i] or (not inside[i] and shape[i] in templates)
    return " ".join(unescape("".join(text for i, text in page.texts if marked[i] and not dropped[i])).split())
