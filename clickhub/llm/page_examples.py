"""Synthetic labelled pages for training the main-text extractor.

Crawled pages have no main-text labels, so pages are generated from common layout components:
semantic or plain markup, descriptive or uninformative class names, and boilerplate around and
inside the article. Only the layout matters to the model, so the words are random.
"""

import random

from clickhub.llm.dom import HINT_KEYWORDS

# A page's HTML and its main-text blocks.
Example = tuple[str, list[str]]

_LAYOUT_NAMES = (
    "container wrapper row col inner layout has-sidebar site page box".split()
)


def generate_pages(count: int, seed: int = 0) -> list[Example]:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioudlmnrst", k=rng.randint(2, 9))) for _ in range(2000)
    ]
    return [_PageGenerator(rng, words).compose() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self._rng = rng
        self._words = words
        self._main = []
        self._semantic = rng.random() < 0.6
        self._named = rng.random() < 0.85

    def compose(self) -> Example:
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        content = self._some(0.15, self._menu) + self._article()
        content += self._some(
            0.3, self._comments, self._teasers, self._advert, self._form
        )
        if self._chance(0.5):
            content = self._box("content", content, "main")
        sidebar = self._some(0.45, self._sidebar)
        if self._chance(0.08):
            columns = [f"<td>{content}", f"<td>{sidebar or self._links()}"]
            middle = f"<table><tr>{''.join(self._rng.sample(columns, 2))}</table>"
        else:
            middle = "".join(self._rng.sample([content, sidebar], 2))
        body = top + self._wrapped(middle) + self._some(0.85, self._footer)
        body = self._wrapped(body + self._some(0.15, self._notice))
        return (f"<form>{body}</form>" if self._chance(0.02) else body), self._main

    def _article(self) -> str:
        rng = self._rng
        header = (
            self._block(rng.choice(["h1"] * 6 + ["h2"]), 1, 12)
            if self._chance(0.9)
            else ""
        )
        header += (
            self._box("byline", self._text(2, 8), named=True)
            if self._chance(0.2)
            else ""
        )
        if header and self._chance(0.2):
            header = (
                f"<header>{header}</header>"
                if self._semantic
                else f'<div class="post-header">{header}</div>'
            )
        parts = [self._passage() for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 20]))]
        for builder in (self._advert, self._teasers, self._form, self._notice):
            if self._chance(0.12):
                parts.insert(rng.randint(1, len(parts)), builder(named=True))
        body = "".join(parts)
        body = self._box("content", body) if self._chance(0.3) else body
        body += "".join(
            builder(named=True)
            for builder in (self._footer, self._comments)
            if self._chance(0.15)
        )
        return (
            self._box("content", header + body, "article")
            if self._chance(0.93)
            else header + body
        )

    def _passage(self) -> str:
        draw = self._rng.random()
        items = range(self._rng.randint(2, 4))
        if draw < 0.06:
            return f"<ul>{''.join(self._block('li', 1, 20) for _ in items)}</ul>"
        if draw < 0.09:
            rows = (
                f"<tr>{self._block('td', 1, 4)}{self._block('td', 1, 6)}</tr>"
                for _ in items
            )
            return f"<table>{''.join(rows)}</table>"
        if draw < 0.11:
            return f"<figure><img>{self._block('figcaption', 3, 15)}</figure>"
        if draw < 0.18:
            tag = self._rng.choice(["section", "blockquote", "div"])
            return f"<{tag}>{self._passage()}{self._passage()}</{tag}>"
        heading = self._block("h2", 1, 8) if draw < 0.3 else ""
        tag = self._rng.choice(["p"] * 12 + ["div", "pre", "blockquote"])
        return heading + self._block(
            tag, 1, self._rng.choice([3, 20, 60, 120, 400]), bare=draw > 0.97
        )

    def _block(
        self, tag: str, min_words: int, max_words: int, bare: bool = False
    ) -> str:
        """Generate and record a main-text block, sometimes with an inline link."""
        self._main.append(self._text(min_words, max_words))
        words = self._main[-1].split()
        if len(words) > 3 and self._chance(0.25):
            words[1:3] = [f'<a href="/">{words[1]} {words[2]}</a>']
        return f"{' '.join(words)}<hr>" if bare else f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        tag = self._rng.choice(["div", "div", "p", "h1"])
        inner = f"<{tag}>{self._text(1, 6)}</{tag}>" + self._some(
            0.4, self._menu, self._form, self._lines
        )
        return self._box("frame", inner, "header")

    def _footer(self, named: bool = False) -> str:
        return self._box(
            "frame", self._lines() + self._some(0.4, self._links), "footer", named
        )

    def _menu(self) -> str:
        return self._box("navigation", self._links(), "nav")

    def _notice(self, named: bool = False) -> str:
        return self._box(
            "notice",
            self._lines() + "<button>OK</button>" * self._chance(0.5),
            named=named,
        )

    def _advert(self, named: bool = False) -> str:
        return self._box(
            "advert", self._lines() + self._link(3) * self._chance(0.3), named=named
        )

    def _form(self, named: bool = False) -> str:
        return self._box(
            "form", f"{self._lines()}<input><button>Send</button>", "form", named
        )

    def _teasers(self, named: bool = False) -> str:
        tag = "article" if self._semantic and self._chance(0.4) else "div"
        cards = "".join(
            f"<{tag}><h3>{self._link(8)}</h3>{self._lines()}</{tag}>" for _ in range(2)
        )
        inner = f"<h3>{self._text(1, 3)}</h3>" + (
            cards if self._chance(0.4) else self._links(9)
        )
        return self._box("sidebar", inner, "aside", named)

    def _sidebar(self) -> str:
        return self._box(
            "sidebar",
            self._lines(80) + self._some(0.5, self._teasers, self._advert),
            "aside",
        )

    def _comments(self, named: bool = False) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "p", "article" if self._semantic else "div"]
        )
        class_attr = ' class="comment"' if self._named and self._chance(0.6) else ""
        has_author = self._chance(0.6) and tag != "p"
        entries = (
            (
                f"<div>{self._link(2)}</div>{self._lines(120)}"
                if has_author
                else self._text(3, 120)
            )
            for _ in range(self._rng.randint(1, 5))
        )
        inner = "".join(f"<{tag}{class_attr}>{entry}</{tag}>" for entry in entries)
        inner = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.6) + inner
        return self._box("comments", inner, self._rng.choice(["section", "div"]), named)

    def _box(
        self, hint: str, inner: str, semantic_tag: str = "div", named: bool = False
    ) -> str:
        """Build an element whose tag or class may indicate its role; ``named`` guarantees it."""
        tag = semantic_tag if self._semantic and self._chance(0.85) else "div"
        if tag not in ("div", "section"):
            named = self._named and self._chance(0.3)
        else:
            named = named or self._named and self._chance(0.85)
        css_class = self._rng.choice(HINT_KEYWORDS[hint].split()) if named else ""
        prefix = (
            self._rng.choice(["post-", "main-", "page-"])
            if css_class and self._chance(0.15)
            else ""
        )
        return f'<{tag} class="{prefix}{css_class}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.35):
            inner = f'<div class="{self._rng.choice(_LAYOUT_NAMES)}">{inner}</div>'
        return inner

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(1, 6))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _lines(self, max_words: int = 30) -> str:
        if self._chance(0.5):
            return self._text(2, max_words)
        return "".join(
            f"<p>{self._text(2, max_words)}</p>" for _ in range(self._rng.randint(1, 2))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        words = self._rng.choices(
            self._words, k=self._rng.randint(min_words, max_words)
        )
        sentence_length = self._rng.choice([3, 6, 12, 500])
        text = ". ".join(
            " ".join(words[i : i + sentence_length])
            for i in range(0, len(words), sentence_length)
        )
        return text + "." * self._chance(0.6)

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
