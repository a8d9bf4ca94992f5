"""Extract the article from a single page using its markup and text distribution.

This covers cases that site templates cannot: ads, comments and teasers vary between pages, and
a host may have only one page.
"""

from __future__ import annotations

import re
from collections import Counter

from tillhouse.llm.html_tree import BLOCK_TAGS, Page

# Tags, and keywords in a class, id or role, that conventionally mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies dialog discussion
    footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)

# Block-level tags that hold prose, as opposed to layout containers.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s="'/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:tag|category)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum link count and link density for a container to be classified as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.7


def extract_article_text(page: Page) -> str:
    """Delete boilerplate and menus from the page in place, then return the article text."""
    _delete_boilerplate(page)
    _delete_menus(page)
    return page.text(_find_article_root(page))


def _delete_boilerplate(page: Page) -> None:
    lengths, article_end = page.text_lengths(), 0
    landmark_counts = page.totals([tag in ("h1", "main") for tag in page.tags])
    for node, tag in enumerate(page.tags):
        if not tag:
            continue
        keywords = (
            _extract_attribute_keywords(page.attributes[node])
            if page.attributes[node]
            else ()
        )
        is_site_header = (
            tag == "header" or "header" in keywords and tag != "h1"
        ) and node >= article_end
        if (
            tag in _BOILERPLATE_TAGS
            or is_site_header
            or "hidden" in keywords
            or _BOILERPLATE_KEYWORDS & {*keywords}
        ):
            # Keep wrappers around the main content, which may be a form or have a class like "with-sidebar".
            if not (landmark_counts[node] and 2 * lengths[node] > lengths[0]):
                page.delete(node)
                continue
        if tag in ("article", "main"):
            article_end = max(article_end, page.ends[node])


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus `hidden` if it is not displayed."""
    keywords = set()
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            keywords.update(
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _TOPIC_CLASS_PATTERN.sub("", value)
                )
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            keywords.add("hidden")
    if keywords & {"article", "entry", "post", "story"}:
        keywords.discard("header")
    return keywords


def _delete_menus(page: Page) -> None:
    if page.tags.count("a") < _MENU_LINKS:
        return
    lengths = page.text_lengths()
    link_counts = [0] * len(lengths)
    link_lengths = [0] * len(lengths)
    remaining_lengths = [len(text.strip()) for text in page.texts]
    # Delete inner menus first so that a short article next to a menu is not deleted along with it.
    for node in range(len(lengths) - 1, 0, -1):
        tag, parent = page.tags[node], page.parents[node]
        if tag == "a":
            link_counts[node], link_lengths[node] = 1, remaining_lengths[node]
        is_menu = (
            link_counts[node] >= _MENU_LINKS
            and link_lengths[node] >= _MENU_SHARE * remaining_lengths[node]
        )
        if is_menu and tag in BLOCK_TAGS and tag not in ("p", "article", "main"):
            page.delete(node)
        else:
            link_counts[parent] += link_counts[node]
            link_lengths[parent] += link_lengths[node]
            remaining_lengths[parent] += remaining_lengths[node]


def _find_article_root(page: Page) -> int:
    """Return the `<article>` node, falling back to the lowest common ancestor of the headline and main content."""
    lengths = page.text_lengths()

    def find_nonempty_nodes(tag: str, root: int) -> list[int]:
        nodes = range(root, page.ends[root])
        return [node for node in nodes if page.tags[node] == tag and lengths[node]]

    scope = max(find_nonempty_nodes("main", 0), key=lengths.__getitem__, default=0)
    headline = max(
        find_nonempty_nodes("h1", scope), key=lengths.__getitem__, default=None
    )
    headline_ancestors = page.ancestors(headline) if headline else []
    for node in headline_ancestors:
        if page.tags[node] == "article":
            return node

    body = _find_main_container(page, scope, lengths, set(headline_ancestors))
    body_ancestors = page.ancestors(body)
    if not headline:
        article = next(
            (node for node in body_ancestors if page.tags[node] == "article"), None
        )
        return (
            article
            or scope
            or next(node for node in body_ancestors if 2 * lengths[node] >= lengths[0])
        )
    return max(set(body_ancestors) & set(headline_ancestors))


def _find_main_container(
    page: Page, scope: int, lengths: list[int], headline_ancestors: set[int]
) -> int:
    """Return the container with the most paragraph text, weighting ancestors of the headline by 3."""
    block_counts = page.totals([tag in BLOCK_TAGS for tag in page.tags])
    scores: Counter[int] = Counter({scope: 0})
    node = scope + 1
    while node < page.ends[scope]:
        tag, parent = page.tags[node], page.parents[node]
        if tag in PROSE_TAGS or block_counts[node] == (tag in BLOCK_TAGS):
            if tag != "h1":
                scores[parent] += 2 * lengths[node]
                scores[page.parents[parent]] += lengths[node] * (parent != scope)
            node = page.ends[node]
        else:
            node += 1
    return max(
        scores,
        key=lambda container: scores[container]
        * (3 if container in headline_ancestors else 1),
    )
