"""A small fallback training set of synthetic HTML pages labelled with their main text.

Pages are built from common site components in four markup styles: semantic tags, descriptive class
names, bare ``div`` elements, and flat blocks that can only be distinguished by their text.
"""

import random
from itertools import count

LABELLED_PAGES_SCHEMA = "html string, main_text string"

# Opening tags for each page component, as (semantic markup, class-name markup).
_OPENING_TAGS = {
    "header": ("header", 'div id="header"'),
    "menu": ("nav", 'div class="menu"'),
    "notice": ("dialog", 'div class="cookie-notice"'),
    "advert": ('div class="ad"', 'div class="sponsored"'),
    "byline": ("footer", 'p class="byline"'),
    "sidebar": ("aside", 'div class="sidebar"'),
    "related": ("aside", 'div class="related"'),
    "form": ("form", 'div class="newsletter"'),
    "comments": ('section id="comments"', 'div class="comments"'),
    "footer": ("footer", 'div class="footer"'),
    "article": ("article", 'div class="post"'),
    "page": ("main", 'div id="content"'),
}
_SEMANTIC, _NAMED, _BARE, _FLAT = range(4)


def generate_example_pages(
    num_pages: int = 400, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``LABELLED_PAGES_SCHEMA`` rows deterministically from ``seed``."""
    rng = random.Random(seed)
    return [_PageGenerator(rng, i % 4).write() for i in range(num_pages)]


class _PageGenerator:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._chance, self._style = rng, style
        self._numbers = count()
        self._main: list[str] = []
        self._is_boxed = style == _BARE or rng.random() < 0.75
        self._paragraph = rng.choice(["p", "p", "p", "div"])

    def write(self) -> tuple[str, str]:
        article = self._article()
        if self._is_boxed:
            article = self._wrap("article", article)
        content = self._some("advert", "sidebar") + article
        content += self._some("related", "comments", "form")
        if self._chance.random() < 0.4:
            content = self._wrap("page", content)
        top = self._some("notice", "header", "menu")
        bottom = self._some("sidebar", "footer")
        return f"<html><body>{top}{content}{bottom}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        headline = f"<h1>{self._kept(1, 14)}</h1>"
        if self._style < _BARE and self._chance.random() < 0.5:
            headline = self._wrap("header", headline + self._some("byline"))
        bodies = [
            self._passages() for _ in range(self._chance.choice([1, 1, 1, 1, 2, 3]))
        ]
        if self._style == _FLAT or self._chance.random() < 0.5:
            return headline + "".join(bodies)
        opening_tag = (
            "<section>" if self._style == _SEMANTIC else '<section class="part">'
        )
        sections = (f"{opening_tag}{body}</section>" for body in bodies)
        return headline + self._some("related").join(sections)

    def _passages(self) -> str:
        weights = dict(long=10, short=4, linked=3, heading=2, list=1, quote=1, aside=2)
        kinds = self._chance.choices(
            list(weights), weights.values(), k=self._chance.randint(0, 10)
        )
        return "".join(
            map(self._passage, [self._chance.choice(["long", "long", "short"]), *kinds])
        )

    def _passage(self, kind: str) -> str:
        match kind:
            case "long":
                return f"<{self._paragraph}>{self._kept(12, 140)}</{self._paragraph}>"
            case "short":
                return f"<{self._paragraph}>{self._kept(1, 12)}</{self._paragraph}>"
            case "linked":
                *words, link_text = self._kept(3, self._chance.choice([6, 30])).split()
                return f'<p>{" ".join(words)} <a href="/">{link_text}</a></p>'
            case "heading":
                return f"<h2>{self._kept(1, 8)}</h2>"
            case "list":
                return f"<ul>{''.join(f'<li>{self._kept(1, 20)}</li>' for _ in range(3))}</ul>"
            case "quote":
                return f"<blockquote>{self._kept(5, 50)}</blockquote>"
        asides = (
            ["related"] if self._style >= _BARE else ["advert", "byline", "sidebar"]
        )
        return self._part(self._chance.choice(asides), may_be_bare=False)

    def _some(self, *names: str) -> str:
        return "".join(
            self._part(name) for name in names if self._chance.random() < 0.6
        )

    def _part(self, name: str, may_be_bare: bool = True) -> str:
        match name:
            case "notice" | "advert" | "form" | "footer" if self._style == _FLAT:
                inner_html = f"<p>{self._words(2, 9)} {self._link(3)}</p>"
            case "sidebar" | "comments" if self._style == _FLAT:
                inner_html = f"<p>{self._words(1, 3)}</p>{self._links(8)}<p>{self._words(2, 9)}</p>"
            case "header":
                title = self._chance.choice([self._link(3), self._words(1, 3)])
                inner_html = (
                    f"<h1>{title if self._style < _BARE else self._link(3)}</h1>"
                )
                inner_html += f"<div>{self._words(2, 9)}</div>"
            case "byline":
                inner_html = self._words(1, 8)
            case "menu":
                inner_html = self._links(2)
            case "sidebar":
                inner_html = (
                    f"<h3>{self._words(1, 3)}</h3>{self._links(8)}{self._chatter()}"
                )
            case "related":
                inner_html = (
                    f"<p>{self._words(0, 2)} {self._link(9)} {self._link(9)}</p>"
                )
                inner_html += self._links(9)
            case "comments":
                author = self._chance.choice([self._link(2), self._words(1, 2), ""])
                replies = (f"<div>{author}{self._chatter()}</div>" for _ in range(3))
                inner_html = f"<h3>{self._words(1, 2)}</h3>{''.join(replies)}"
            case _:
                inline_html = (
                    f"{self._words(3, 60)} {self._chance.choice(['', self._link(3)])}"
                )
                inner_html = self._chance.choice([inline_html, self._chatter()])
        return self._wrap(name, inner_html, may_be_bare and self._is_boxed)

    def _wrap(self, name: str, inner_html: str, may_be_bare: bool = False) -> str:
        if self._style == _FLAT:
            return inner_html
        is_bare = self._style == _BARE or (may_be_bare and self._chance.random() < 0.15)
        opening_tag = "div" if is_bare else _OPENING_TAGS[name][self._style]
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _chatter(self) -> str:
        return "".join(
            f"<p>{self._words(3, 90)}</p>" for _ in range(self._chance.randint(1, 2))
        )

    def _links(self, max_words: int) -> str:
        items = (
            f"<li>{self._link(max_words)}</li>"
            for _ in range(self._chance.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return self._main[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = self._chance.randint(min_words, max_words)
        return " ".join(f"w{next(self._numbers)}" for _ in range(num_words))
