"""A lenient HTML parser that stores the tree in flat lists to support arbitrary nesting depth."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from xxhash import xxh3_64_intdigest

# Element categories based on the HTML standard: block-level elements, void elements, and
# elements whose content is never rendered as body text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this when open in between).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_HIDDEN_TAG_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _NON_CONTENT_TAGS
}
_SKIPPED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_SEPARATOR_TAGS = BLOCK_TAGS | {"br", "hr"}

TEXT = ""


class Page:
    """A parsed HTML page with its nodes stored in document order.

    Node 0 is the root, and the subtree of node n is `range(n, ends[n])`. Elements store their raw
    attribute string in `attributes`. Text nodes have the tag `TEXT` and store their content in `texts`.
    """

    def __init__(self, html: str):
        self.tags = ["body"]
        self.parents = [0]
        self.attributes = [""]
        self.texts = [""]
        self._path: list[int] = [0]
        self._open: dict[str, list[int]] = defaultdict(list)

        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add(TEXT, "", unescape(html[position : match.start()]))
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash or tag in _SKIPPED_TAGS:
                self._end(tag)
            elif tag not in _HIDDEN_TAG_END:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _HIDDEN_TAG_END[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
        self._add(TEXT, "", unescape(html[position:]))

        subtree_sizes = self.totals([1] * len(self.tags))
        self.ends = [node + size for node, size in enumerate(subtree_sizes)]

    def totals(self, values: list[int]) -> list[int]:
        """Replace each node's value with the sum over its subtree, in place."""
        parents = self.parents
        for node in range(len(values) - 1, 0, -1):
            values[parents[node]] += values[node]
        return values

    def text_lengths(self) -> list[int]:
        """Return the total text length of each subtree."""
        return self.totals([len(text.strip()) for text in self.texts])

    def ancestors(self, node: int) -> list[int]:
        """Return the path from `node` to the root, inclusive."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def subtree_hashes(self) -> dict[int, int]:
        """Return a 63-bit hash of the tags and words under each block element that contains text.

        Attributes are ignored because menus use them to mark the current page and links carry
        tracking parameters.
        """
        contents: dict[int, list[str]] = defaultdict(list)
        hashes = {}
        for node in range(len(self.tags) - 1, 0, -1):
            tag = self.tags[node]
            if tag == TEXT:
                if words := self.texts[node].split():
                    contents[self.parents[node]].append(" ".join(words))
            elif node in contents:
                digest = (
                    xxh3_64_intdigest("<".join([tag, *contents.pop(node)]).encode())
                    >> 1
                )
                contents[self.parents[node]].append(str(digest))
                if tag in BLOCK_TAGS:
                    hashes[node] = digest
        return hashes

    def delete(self, node: int) -> None:
        """Clear a subtree, leaving a single space if its root was a block element."""
        end = self.ends[node]
        was_block = self.tags[node] in BLOCK_TAGS
        self.tags[node:end] = self.texts[node:end] = self.attributes[node:end] = [
            ""
        ] * (end - node)
        self.texts[node] = " " * was_block

    def text(self, root: int) -> str:
        """Return the text under `root`, collapsing whitespace and block boundaries to single spaces."""
        nodes = range(root, self.ends[root])
        blocks = [node for node in nodes if self.tags[node] in BLOCK_TAGS]
        boundaries = {*blocks, *(self.ends[node] for node in blocks)}
        parts = [
            " " + self.texts[node] if node in boundaries else self.texts[node]
            for node in nodes
        ]
        return " ".join("".join(parts).split())

    def _add(self, tag: str, attributes: str, text: str) -> None:
        self.tags.append(tag)
        self.parents.append(self._path[-1])
        self.attributes.append(attributes)
        self.texts.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self._open["p"]:
            self._close(self._open["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (node := self._innermost(tags_to_close)) and node > self._innermost(
                scope_tags
            ):
                self._close(node)
        node = len(self.tags)
        self._add(tag, attributes, "")
        self._path.append(node)
        self._open[tag].append(node)

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in _SEPARATOR_TAGS:
                self._add(TEXT, "", " ")
        elif tag in BLOCK_TAGS or self.tags[self._path[-1]] not in BLOCK_TAGS:
            self._close(self._open[tag][-1])

    def _innermost(self, tags: list[str]) -> int:
        return max([self._open[tag][-1] for tag in tags if self._open[tag]], default=0)

    def _close(self, node: int) -> None:
        while self._path[-1] >= node:
            self._open[self.tags[self._path.pop()]].pop()
