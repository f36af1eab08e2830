"""Labelled pages to train the main-text model on, composed from what web pages are made of.

Every page is made up: random words in random layouts. What is true to life is which parts
pages have, how those are tagged and named, and whether they hold links, phrases or
sentences. Elements name their state in data-state; children inherit it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from random import Random

STATES = ("frame", "main", "other")

FRAMES = "page wrapper container site layout row column grid outer inner content body wrap"
MAIN_NAMES = "article content post entry story main text body prose markdown single page"

#: Parts beside the main text: their usual tags, the names that they go by, and what they hold.
OTHER_PARTS = (
    ("nav div ul", "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs links", "links"),
    ("header div", "header masthead topbar top banner logo branding head", "links phrases"),
    ("footer div", "footer foot copyright legal bottom credits colophon", "phrases links sentences"),
    ("aside div section", "sidebar side aside widget related recommended popular trending more tags", "links phrases sentences"),
    ("div aside section ins", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner", "sentences phrases"),
    ("div section dialog", "cookie cookies consent notice notification gdpr alert warning message popup modal overlay privacy", "sentences buttons"),
    ("form div section", "form search login signup subscribe newsletter contact register email", "buttons phrases sentences"),
    ("section div ol", "comments comment replies reply respond discussion responses reviews disqus thread", "comments"),
    ("div ul p", "share sharing social follow buttons meta byline author", "links phrases"),
    ("noscript div", "hidden noscript", "sentences"),
)


class Writer:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def phrase(self, least: int = 1, most: int = 5) -> str:
        words = ("".join(self.random.choices("abcdefghijklmnoprstuvz", k=self.random.randint(1, 11))) for _ in range(self.random.randint(least, most)))
        return " ".join(words).capitalize()

    def sentences(self, most: int = 5) -> str:
        return " ".join(f"{self.phrase(1, 20)}." for _ in range(self.random.randint(1, most)))

    def some(self, part: Callable[[], str], least: int, most: int) -> str:
        return "".join(part() for _ in range(self.random.randint(least, most)))

    def names(self, names: str) -> str:
        """A class or id with one or two of the names, or nothing."""
        chosen = "-".join(self.random.sample(names.split(), self.random.randint(1, 2)))
        return self.random.choice((f' class="{chosen}"', f' id="{chosen}"', f' class="{chosen}"', ""))

    def links(self) -> str:
        link = lambda: f'<a href="/">{self.phrase(1, 3)}</a>'
        return self.random.choice((lambda: f"<ul>{self.some(lambda: f'<li>{link()}</li>', 2, 8)}</ul>", lambda: self.some(link, 1, 6)))()

    def phrases(self) -> str:
        return self.random.choice((lambda: self.phrase(1, 6), lambda: f"<h3>{self.phrase()}</h3>{self.phrase()}", lambda: f"<p>&copy; {self.phrase()}</p>"))()

    def prose(self) -> str:
        return self.random.choice((self.sentences, lambda: self.some(lambda: f"<p>{self.sentences()}</p>", 1, 3), lambda: f"<h3>{self.phrase()}</h3><p>{self.sentences()}</p>"))()

    def buttons(self) -> str:
        return f"<label>{self.phrase()}</label><input><button>{self.phrase(1, 2)}</button>"

    def comments(self) -> str:
        tag = self.random.choice(("div", "li", "article", "p"))
        return f"<h3>{self.phrase()}</h3>" + self.some(lambda: f"<{tag}{self.names('comment reply body author')}>{self.prose() if tag != 'p' else self.sentences()}</{tag}>", 1, 5)

    def other(self) -> str:
        tags, names, kinds = self.random.choice(OTHER_PARTS)
        tag, write = self.random.choice(tags.split()), {"links": self.links, "phrases": self.phrases, "sentences": self.prose, "buttons": self.buttons, "comments": self.comments}
        chosen = self.names(names)
        if not chosen and tag in ("div", "section", "ul", "ol", "p"):  # nothing else would tell it from main text
            chosen = f' class="{self.random.choice(names.split())}"'
        return f'<{tag} data-state="other"{chosen}>{self.some(lambda: write[self.random.choice(kinds.split())](), 1, 2)}</{tag}>'

    def paragraph(self) -> str:
        text = self.random.choice((self.sentences, self.sentences, self.sentences, lambda: self.phrase(1, 12)))()
        return self.random.choices((
            lambda: f"<p>{text}</p>", lambda: f"<p>{text} <a href='/'>{self.phrase()}</a> {self.sentences(2)}</p>", lambda: f"<h2>{self.phrase(1, 8)}</h2>",
            lambda: f"<ul>{self.some(lambda: f'<li>{self.phrase(1, 12)}</li>', 2, 6)}</ul>", lambda: f"<ol>{self.some(lambda: f'<li>{self.sentences(2)}</li>', 2, 6)}</ol>",
            lambda: f"<blockquote><p>{text}</p></blockquote>", lambda: f"<pre>{text}</pre>", lambda: f"<div>{text}</div>", lambda: f"<section><h3>{self.phrase()}</h3><p>{text}</p></section>",
            lambda: f"<table>{self.some(lambda: f'<tr><th>{self.phrase(1, 2)}</th><td>{self.phrase()}</td></tr>', 2, 5)}</table>",
            lambda: f"<figure><img><figcaption>{self.phrase(2, 12)}</figcaption></figure>", lambda: f"<dl><dt>{self.phrase()}</dt><dd>{text}</dd></dl>",
        ), (30, 6, 5, 2, 2, 2, 1, 3, 2, 1, 1, 1))[0]()

    def main(self) -> str:
        tag = self.random.choice(("article", "article", "main", "div", "section"))
        names = self.names(MAIN_NAMES)
        title = f"<h1>{self.phrase(1, 10)}</h1>"
        body = [self.random.choice((title, title, f"<header>{title}</header>", ""))] + [self.paragraph() for _ in range(self.random.randint(1, 14))]
        if self.random.random() < 0.2:  # no element of its own around the main text
            return "".join(re.sub(r"^<(\w+)", r'<\1 data-state="main"', part) for part in body)
        for _ in range(self.random.choice((0, 0, 0, 1, 2))):
            body.insert(self.random.randint(1, len(body)), self.other())
        return f'<{tag} data-state="main"{names}>{"".join(body)}</{tag}>'

    def page(self) -> str:
        parts = self.some(self.other, 0, 4) + self.main() + self.some(self.other, 0, 3)
        for _ in range(self.random.choice((0, 0, 1, 2))):
            parts = f'{self.some(self.other, 0, 1)}<div data-state="frame"{self.names(FRAMES)}>{parts}</div>{self.some(self.other, 0, 1)}'
        return f"<html><head><meta><title>{self.phrase()}</title></head><body>{parts}</body></html>"


def labelled_pages(count: int = 800, seed: int = 1) -> Iterator[str]:
    writer = Writer(seed)
    return (writer.page() for _ in range(count))
