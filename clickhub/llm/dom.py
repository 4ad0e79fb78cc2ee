"""Parse HTML pages into trees of block elements and text nodes, and compute node features."""

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

from clickhub.llm.arrays import ranges, find_runs

# Block-level tags, grouped by semantic role.
TAG_ROLES = {
    "plain": "div center address details summary fieldset hgroup",
    "article": "article",
    "main": "main",
    "section": "section",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form",
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
}
# Keywords in class, id and role attributes, grouped by the type of content they indicate.
HINT_KEYWORDS = {
    "content": "article body content entry main page post prose story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toc",
    "frame": (
        "banner bottom colophon contentinfo copyright foot footer head header masthead top topbar"
    ),
    "sidebar": (
        "aside complementary more popular rail recommended related side sidebar trending widget"
    ),
    "notice": (
        "alert consent cookie cookies disclaimer gdpr legal modal notice overlay paywall popup"
    ),
    "advert": "ad ads advert advertisement advertising promo promotion sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe subscription",
    "comments": (
        "comment comments discussion disqus feedback replies reply respond responses thread"
    ),
    "byline": "author byline date meta",
}
# Elements whose content is not rendered as page text, and void elements, which have no content.
_SKIPPED_TAGS = set(
    "script style title template noscript svg iframe object select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags and the open elements they implicitly close. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(TAG_ROLES.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_TEXT_ROLE = len(TAG_ROLES)
_BOILERPLATE_ROLE_MASK = sum(
    1 << list(TAG_ROLES).index(r) for r in ("navigation", "footer", "aside", "form")
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class DomForest:
    """The DOM nodes of a batch of pages, in document order.

    A root is its own parent, and only leaves have text.
    """

    def __init__(self, pages: list[str | None]):
        nodes, self.texts = [], []
        for page_index, page in enumerate(pages):
            _TreeBuilder(page_index, nodes, self.texts).build(page or "")
        columns = np.array(nodes, np.int64).reshape(-1, 8).T
        self.pages, self.parents, self.depths, self.roles, self.hints = columns[:5]
        self._linked, self._stops, self._controls = columns[5:]
        self.chars = np.array([len(text) for text in self.texts], np.int64)
        self._roots = np.flatnonzero(self.depths == 0)[self.pages]
        order = np.argsort(self.depths, kind="stable")
        # Non-root nodes grouped by depth, shallowest first.
        self.levels = np.split(order, find_runs(self.depths[order])[0][1:])[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.copy()
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def features(self) -> np.ndarray:
        """Return one feature row per node: subtree density, tag, hints, position and siblings."""
        is_text = self.roles == _TEXT_ROLE
        role_ids = np.where(is_text, self.roles[self.parents], self.roles)
        role = {name: role_ids == role_id for role_id, name in enumerate(TAG_ROLES)}
        counts = [self.chars, self._linked, self._stops, self.chars * role["paragraph"]]
        counts += [
            self._controls,
            is_text,
            ~is_text,
            role["title"],
            role["article"] | role["main"],
        ]
        totals = self.subtree_sums(np.column_stack(counts)).T
        (
            chars,
            link_chars,
            punctuation,
            prose,
            controls,
            blocks,
            elements,
            titles,
            articles,
        ) = totals
        size, roots = np.maximum(chars, 1), self._roots
        link_density = link_chars / size
        text_ratio = chars / size[roots]
        only_child = is_text & (blocks[self.parents] == 1)
        container = np.where(only_child, self.parents[self.parents], self.parents)

        # An element that wraps both the title and body text is a weak signal for its descendants.
        flags = 1 << self.roles | self.hints << _TEXT_ROLE + 1
        wraps_page = (titles > 0) & (prose > 0) & (text_ratio > 0.1)
        inherited = self._inherited(flags)
        enclosing = self._inherited(np.where(wraps_page, 0, flags))
        boilerplate = (enclosing & _BOILERPLATE_ROLE_MASK != 0) | (
            enclosing >> _TEXT_ROLE + 2 != 0
        )
        content_chars = (self.chars - self._linked) * ~boilerplate * ~role["title"]
        subtree_content = self.subtree_sums(content_chars)
        content_ratio = subtree_content / np.maximum(subtree_content[roots], 1)
        densest = self._best_of_each_page(
            np.bincount(container, content_chars, len(content_chars))
        )
        title_root = self._best_of_each_page(
            (self.depths + 1) * (titles > 0) * (content_ratio > 0.05)
        )

        chars_before = np.cumsum(self.chars) - self.chars
        titles_before = np.cumsum(role["title"])
        columns = [
            is_text,
            self.depths,
            chars,
            blocks,
            chars / (elements + 1),
            boilerplate,
        ]
        columns += [
            size / np.maximum(blocks, 1),
            punctuation / size,
            prose / size,
            chars / size[container],
        ]
        columns += [
            (chars_before - chars_before[roots]) / size[roots],
            articles[roots] > 0,
        ]
        columns += [
            titles_before > titles_before[roots],
            titles[roots] > 0,
            articles > 0,
        ]
        for values in (link_density, text_ratio, content_ratio, titles > 0, controls):
            columns += [values, values[container]]
        for mask in (densest, title_root):
            columns += [self._inherited(mask), self.subtree_sums(mask), mask[container]]
        columns += [*role.values(), *self._sibling_statistics(chars, link_density)]
        columns += [self.hints >> bit & 1 for bit in range(len(HINT_KEYWORDS))]
        columns += [
            enclosing >> bit & 1
            for bit in range(1, _TEXT_ROLE + 1 + len(HINT_KEYWORDS))
        ]
        columns += [
            inherited >> bit & 1
            for bit in (_ROLE_BY_TAG["article"], _ROLE_BY_TAG["main"], _TEXT_ROLE + 1)
        ]
        return np.stack(columns, dtype=np.float32).T.copy()

    def _inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags and those of its ancestors."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    def _best_of_each_page(self, scores: np.ndarray) -> np.ndarray:
        page_max = np.maximum.reduceat(scores, np.flatnonzero(self.depths == 0))
        return (scores == page_max[self.pages]) & (scores > 0)

    def _sibling_statistics(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Return sibling position, same-role count, and each neighbour's size and link density."""
        sibling_groups = np.where(self.depths == 0, -1 - self.parents, self.parents)
        order = np.argsort(sibling_groups, kind="stable")
        sizes = find_runs(sibling_groups[order])[1]
        num_before, num_after, previous, following = np.empty((4, len(order)), np.int64)
        previous[order], following[order] = np.roll(order, 1), np.roll(order, -1)
        num_before[order] = ranges(0, sizes)
        num_after[order] = sizes.repeat(sizes) - 1 - num_before[order]
        _, role_groups, role_counts = np.unique(
            sibling_groups * 32 + self.roles, return_inverse=True, return_counts=True
        )
        neighbour_features = [
            np.where(num_siblings > 0, values[neighbour], -1)
            for num_siblings, neighbour in (
                (num_before, previous),
                (num_after, following),
            )
            for values in (chars, link_density)
        ]
        return [num_before, num_after, role_counts[role_groups], *neighbour_features]


class _TreeBuilder(HTMLParser):
    """An HTML parser that appends a page's nodes to the given lists.

    Like a browser, it closes unclosed elements and ignores unmatched end tags.
    """

    def __init__(self, page_index: int, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._page = page_index
        self._nodes = nodes
        self._texts = texts
        self._open = [("", len(nodes))]
        self._open_counts = Counter()
        self._run = []
        self._run_linked = 0
        self._in_link = False
        self._unread_tag = ""
        self._unread_open = Counter()
        nodes.append([page_index, len(nodes), 0, 0, 0, 0, 0, 0])
        texts.append("")

    def build(self, html: str) -> None:
        # Python's parser can raise on marked sections, which browsers treat as comments, and on
        # numeric character references with thousands of digits.
        self.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ROLE_BY_TAG and self._unread_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self._unread_tag = ""
        if self._unread_tag:
            self._unread_open[tag] += 1
            return
        if tag in ("input", "button", "select", "textarea"):
            self._nodes[self._open[-1][1]][-1] += 1
        if tag in _ROLE_BY_TAG or tag == "hr":
            self._end_run()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._pop()
        can_hide = tag not in _VOID_TAGS and tag not in ("html", "body")
        if tag in _SKIPPED_TAGS or (attrs and can_hide and _is_hidden(attrs)):
            self._unread_tag, self._unread_open = tag, Counter([tag])
        elif tag in _ROLE_BY_TAG:
            self._add("", _ROLE_BY_TAG[tag], _hint_mask(attrs) if attrs else 0, 0, 0)
            self._open.append((tag, len(self._nodes) - 1))
            self._open_counts[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._run.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unread_tag and (self._unread_open[tag] or not self._open_counts[tag]):
            self._unread_open[tag] = max(self._unread_open[tag] - 1, 0)
            if not self._unread_open[self._unread_tag]:
                self._unread_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open_counts[tag]:
            self._end_run()
            self._unread_tag, self._in_link = "", False
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread_tag:
            self._run.append(data)
            self._run_linked += len(data) * self._in_link

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            punctuation_count = text.count(".") + text.count(",")
            self._add(
                text, _TEXT_ROLE, 0, min(self._run_linked, len(text)), punctuation_count
            )
        self._run, self._run_linked = [], 0

    def _add(self, text: str, *fields: int) -> None:
        self._nodes.append([self._page, self._open[-1][1], len(self._open), *fields, 0])
        self._texts.append(text)

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )


def _hint_mask(attrs: list[tuple[str, str | None]]) -> int:
    attr_text = " ".join(
        value or ""
        for name, value in attrs
        if name in ("class", "id", "role", "itemprop")
    )
    return sum(
        {
            _HINT_BIT_BY_WORD.get(word.lower(), 0)
            for word in _WORD_PATTERN.findall(attr_text)
        }
    )
