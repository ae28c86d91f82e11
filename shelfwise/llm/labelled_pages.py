"""Labelled pages from which the main-text model learns.

The pages are made up: each is put together at random, from a fixed seed, of parts as
they occur on news sites, blogs, shops and manuals.  Elements marked ``data-main``
belong to the main text with all that they hold, but for parts marked ``data-other``.
"""

from __future__ import annotations

import random

PAGES = 600
WORDS = ("the council met on Tuesday to settle what becomes of the old bridge that nobody had crossed since the flood and "
         "repairs would cost more than a new one said mayor Reed while engineers from Norden asked for another year").split()

# Names that sites give to their parts, in classes and ids.
WRAPPERS = "page wrapper container site layout row col grid outer inner main-wrapper site-main body-wrap".split()
MAIN_NAMES = ("content post entry article story text main post-content entry-content article-body story-body article-text "
              "post-body page-content documentation markdown-body").split()
OTHER_PARTS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs topbar tabs pagination pager toc links"),
    "header": ("header div", "header masthead site-header branding logo banner top"),
    "footer": ("footer div", "footer colophon copyright legal site-footer bottom imprint"),
    "sidebar": ("aside div section", "sidebar widget widget-area rail secondary related recommended popular trending most-read teaser"),
    "notice": ("div section p", "cookie cookies consent notice alert popup modal overlay newsletter subscribe signup paywall login"),
    "advert": ("div p section ins", "ad ads advert advertisement sponsored promo promotion sponsor adbox"),
    "comments": ("section div ol", "comments comment discussion disqus responses replies reply thread feedback reactions"),
    "share": ("div ul", "share social sharing follow buttons tools meta tags"),
    "form": ("form", "search contact subscribe poll"),
}


class _Writer:
    """Writes the parts of one site; ``tidy`` sites give most parts a name."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.tidy = rng.random() < .8

    def some(self, least: int, most: int) -> str:
        words = [self.rng.choice(WORDS) for _ in range(self.rng.randint(least, most))]
        return " ".join(words).capitalize() + self.rng.choice((".", ".", "", "!"))

    def any_length(self) -> str:
        return self.some(*self.rng.choice(((1, 6), (4, 15), (10, 40), (40, 120))))

    def links(self, least: int, most: int) -> str:
        items = [f"<a href='/{i}'>{self.some(1, 8)}</a>" for i in range(self.rng.randint(least, most))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if self.rng.random() < .6 else " ".join(items)

    def named(self, names: list[str]) -> str:
        chosen = self.rng.choice(names) if self.rng.random() < .5 else f"{self.rng.choice(names)} {self.rng.choice(names)}"
        return f" {self.rng.choice(('class', 'class', 'id'))}='{chosen}'"

    def other(self, kind: str, inside: bool = False) -> str:
        """A part that isn't main text."""
        tags, names = (part.split() for part in OTHER_PARTS[kind])
        tag = self.rng.choice(tags if self.tidy else tags[:1])
        name = self.named(names) if tag in ("div", "p", "ul", "ol", "section", "ins") or self.rng.random() < .5 else ""
        if kind in ("menu", "share"):
            body = self.links(1, 9)
        elif kind == "comments":
            each = [f"<div{self.named(names[:2])}><b>{self.some(1, 2)}</b><p>{self.any_length()}</p></div>" if self.rng.random() < .7 else
                    f"<p>{self.any_length()}</p>" for _ in range(self.rng.randint(1, 6))]
            body = (f"<h3>{self.some(1, 3)}</h3>" if self.rng.random() < .5 else "") + "".join(each)
        elif kind == "sidebar":
            body = f"<h3>{self.some(1, 4)}</h3>" + (self.links(2, 8) if self.rng.random() < .6 else f"<p>{self.any_length()}</p>")
        elif kind == "header":
            body = self.rng.choice((f"<h1>{self.some(1, 4)}</h1>", f"<p>{self.some(1, 6)}</p>", self.some(1, 5))) + self.rng.choice(("", self.links(2, 6)))
        else:
            text = self.some(2, 25)
            body = self.rng.choice((text, text, f"<p>{text}</p>", f"<p>{text}</p>{self.links(1, 3)}"))
        if tag == "p":
            body = self.some(2, 20)
        return f"<{tag}{name}{' data-other' if inside else ''}>{body}</{tag}>"

    def block(self) -> str:
        """A block of main text."""
        kind = self.rng.random()
        if kind < .62:
            return f"<p>{self.any_length()}</p>"
        if kind < .74:
            tag = self.rng.choice(("h2", "h3", "h4"))
            return f"<{tag}>{self.some(1, 9)}</{tag}>"
        if kind < .82:
            return "<ul><li>" + "</li><li>".join(self.any_length() for _ in range(self.rng.randint(1, 6))) + "</li></ul>"
        if kind < .85:
            return self.links(2, 8)
        if kind < .88:
            return f"<table><tr><td>{self.some(1, 4)}</td><td>{self.some(1, 9)}</td></tr></table>"
        tag = self.rng.choice(("blockquote", "pre", "div", "figcaption", "section"))
        return f"<{tag}>{self.any_length()}</{tag}>"

    def article(self) -> list[str]:
        """The blocks of an article: now and then one line, a list of links, or one with other parts between."""
        title = [f"<h1>{self.some(1, 12)}</h1>"] if self.rng.random() < .8 else []
        if self.rng.random() < .2:
            return [*title, self.links(2, 12)]
        blocks = [*title, *(self.block() for _ in range(self.rng.choice((1, 2, 3, 5, 9))))]
        if self.rng.random() < .3:
            blocks.insert(self.rng.randint(len(title), len(blocks)), self.other(self.rng.choice(("advert", "advert", "share", "sidebar", "notice")), True))
        return blocks

    def page(self) -> str:
        above = [self.other(k) for k in ("notice", "header", "menu", "advert") if self.rng.random() < .5]
        below = [self.other(k) for k in ("share", "advert", "comments", "sidebar", "form", "footer") if self.rng.random() < .45]
        blocks = self.article()
        container = self.rng.choice(("article", "article", "main", "div", "div", "section", ""))
        if container:
            name = self.named(MAIN_NAMES) if container in ("div", "section") or self.rng.random() < .4 else ""
            middle = f"<{container}{name} data-main>{''.join(blocks)}</{container}>"
        else:
            middle = "".join(b if " data-other>" in b else b.replace(">", " data-main>", 1) for b in blocks)
        for _ in range(self.rng.choice((0, 0, 1, 2))):
            middle = f"<div{self.named(WRAPPERS) if self.rng.random() < .8 else ''}>{middle}</div>"
        page = "".join(above) + middle + "".join(below)
        return f"<html><body>{page}</body></html>"


def labelled_pages(pages: int = PAGES, seed: int = 1) -> list[str]:
    """Pages of as many made-up sites; the same for the same ``seed``."""
    rng = random.Random(seed)
    return [_Writer(rng).page() for _ in range(pages)]
