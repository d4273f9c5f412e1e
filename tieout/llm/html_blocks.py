"""Web page segmentation into text blocks with shallow features (Kohlschütter et al., 2010)."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "tag_kind",
    "in_furniture",
    "in_marked_content",
    "in_wordiest_container",
)

# Fraction of the words in a <div> used as a paragraph that also count towards its parent container.
# Words in a <section> count towards the parent in full.
_DIVISION_SHARE = 0.9
# Word count multiplier if a container is an article or has a headline: neither, one, or both.
_CUE_WEIGHTS = (1, 3, 100)

# Tags grouped by their role in a page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption li ol p pre summary table th tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {
    *"article body center details div figure main section td".split()
}
_BLOCK_TAGS = _HEADING_TAGS | _TEXT_TAGS | _CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
_IGNORED_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)

# Keywords in class, id and role attributes that indicate boilerplate or content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adv|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|copyright|disqus|foot|footer|header|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|reply|share|side|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|topbar|widget)\b"
)
_ARTICLE_NAME_PATTERN = re.compile(r"\b(?:article|entry|post|story)\b")
_CONTENT_NAME_PATTERN = re.compile(r"\b(?:content|main)\b")
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_STATE_NAME_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_][\w-]*")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none""", re.I
)
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^<>]*/>"
    rf"|<(?P<unseen>{_IGNORED_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.S | re.I,
)

# A container's tag and its start offset in the page.
_Container = tuple[str, int]


class _Element(NamedTuple):
    """An open block element. ``mark`` is 2 within an article, and 1 within other main content."""

    tag: str
    container: _Container
    furniture: str
    mark: int
    article: _Container | None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    within: _Element


def extract_page_blocks(page: str) -> list[tuple[str, list[float]]]:
    """Return the text and :data:`FEATURES` of each block in a page, in document order.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and
    form controls are skipped. Unclosed and unmatched tags are tolerated.
    """
    parents: dict[_Container, _Container] = {}
    blocks = list(_iter_blocks(page, parents))
    main_containers = _find_main_containers(blocks, parents)
    content = [
        elem
        for *_, elem in blocks
        if elem.container in main_containers and not elem.furniture
    ]
    max_mark = max((elem.mark for elem in content), default=0)
    articles = {elem.article for elem in content}
    # The main container is uninformative as a feature if it spans the whole page.
    is_informative = int(
        any(block.within.container not in main_containers for block in blocks)
    )
    shallow_features = [
        (0, 0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0),
    ]

    def is_marked_content(elem: _Element) -> bool:
        return not elem.furniture and elem.mark >= max_mark and elem.article in articles

    return [
        (
            text,
            [
                *shallow_features[i + 1],
                *shallow_features[i],
                *shallow_features[i + 2],
                (elem.tag not in _CONTAINER_TAGS)
                + (elem.tag in _HEADING_TAGS)
                + (elem.tag == "h1"),
                int(bool(elem.furniture)),
                max_mark if is_marked_content(elem) else -1,
                (
                    -1
                    if elem.furniture or elem.container not in main_containers
                    else is_informative
                ),
            ],
        )
        for i, (text, _, _, elem) in enumerate(blocks)
    ]


def _find_main_containers(
    blocks: list[_Block], parents: dict[_Container, _Container]
) -> set[_Container]:
    """Return the container with the highest weighted word count, along with its descendants.

    Words in links and boilerplate are not counted.
    """
    word_counts, with_headline = Counter(), set()
    for _, n_words, link_density, elem in blocks:
        if elem.furniture:
            continue
        targets = [(elem.article or elem.container, 1)]
        if elem.tag == "div" and not elem.article:
            targets.append((parents[elem.container], _DIVISION_SHARE))
        targets += [
            (parents[target], weight)
            for target, weight in targets
            if target[0] == "section"
        ]
        for target, weight in targets:
            word_counts[target] += weight * n_words * (1 - link_density)
        if elem.tag == "h1":
            with_headline.update(target for target, _ in targets)

    def score_container(candidate: _Container) -> float:
        return (
            word_counts[candidate]
            * _CUE_WEIGHTS[(candidate in with_headline) + (candidate[0] == "article")]
        )

    main_containers = {max(word_counts, key=score_container, default=None)}
    for container, parent in parents.items():
        if parent in main_containers:
            main_containers.add(container)
    return main_containers


def _iter_blocks(page: str, parents: dict[_Container, _Container]) -> Iterator[_Block]:
    """Yield the text between block tags, recording each container's parent in ``parents``."""
    stack = [_Element("body", ("body", -1), "", 0, None)]
    depth = Counter()
    parts, n_link_words, in_link = [], 0, False
    for text, tag, markup in _tokenize_html(page):
        parts.append(text := html.unescape(text))
        n_link_words += len(text.split()) if in_link else 0
        if tag == "a":
            in_link = not markup["closing"] and "href" in markup["attributes"].lower()
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCK_TAGS or tag == "hr":
            if words := "".join(parts).split():
                yield _Block(
                    " ".join(words),
                    len(words),
                    min(1, n_link_words / len(words)),
                    stack[-1],
                )
            parts, n_link_words = [], 0
            if tag == "hr":
                continue
            if not markup["closing"]:
                while stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    depth[stack.pop().tag] -= 1
                stack.append(_create_element(tag, markup, stack[-1]))
                parents.setdefault(stack[-1].container, stack[-2].container)
                depth[tag] += 1
            elif depth[tag]:
                while (closed_tag := stack.pop().tag) != tag:
                    depth[closed_tag] -= 1
                depth[tag] -= 1
                in_link = in_link and tag not in _CONTAINER_TAGS and tag != "li"


def _tokenize_html(page: str) -> Iterator[tuple[str, str, re.Match | None]]:
    """Yield (preceding text, tag, match) for each markup token, ending with a sentinel ``hr``."""
    offset = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        yield page[offset : markup.start()], (markup["tag"] or "").lower(), markup
        offset = markup.end()
    yield page[offset:], "hr", None


def _create_element(tag: str, markup: re.Match, parent: _Element) -> _Element:
    """Build an element from its tag, its attributes and the state inherited from ``parent``."""
    attributes = "" if tag == "body" else markup["attributes"]
    names = attributes and _extract_attribute_words(attributes)
    boilerplate = parent.furniture
    # Some sites wrap the whole page in a form or an element named like boilerplate, and wrap
    # headlines in a header.
    if (
        tag == "main"
        or (tag == "article" and boilerplate == "form")
        or (tag == "h1" and boilerplate == "header" and parent.mark)
    ):
        boilerplate = ""
    elif not boilerplate and tag in _BOILERPLATE_TAGS:
        boilerplate = tag
    elif not boilerplate and attributes and tag not in _HEADING_TAGS:
        match = _BOILERPLATE_NAME_PATTERN.search(names) or _HIDDEN_PATTERN.search(
            attributes
        )
        boilerplate = match[0] if match else ""
    is_article_candidate = tag in _CONTAINER_TAGS and not parent.article
    is_article = tag == "article" or (
        is_article_candidate and _ARTICLE_NAME_PATTERN.search(names)
    )
    mark = (
        2
        if is_article
        else int(tag == "main" or bool(_CONTENT_NAME_PATTERN.search(names)))
    )
    container = (tag, markup.start()) if tag in _CONTAINER_TAGS else parent.container
    article = container if is_article else parent.article
    return _Element(tag, container, boilerplate, max(mark, parent.mark), article)


def _extract_attribute_words(attributes: str) -> str:
    """Return the words in class, id and role, excluding state modifiers such as "has-sidebar"."""
    names = re.sub(
        r"(?<=[a-z])(?=[A-Z])",
        "-",
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)),
    ).lower()
    return re.sub(r"[\d_]", " ", _STATE_NAME_PATTERN.sub(" ", names))
