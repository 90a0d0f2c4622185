"""Made-up pages in many layouts, with their main text marked: what the page extractor learns from.

Only the layout carries information. Words are random syllables, so nothing ties the extractor to
a language or a site.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co da el fi ga ho in ju ka lo mi no or pe qui ra so ta un ve wi xo ya ze".split()


class Layout:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.plain = self.rng.random() < 0.25  # a page whose names tell nothing

    def words(self, low: int, high: int) -> str:
        pick, size = self.rng.choice, self.rng.randint(low, high)
        words = ["".join(pick(SYLLABLES) for _ in range(self.rng.randint(1, 4))) + pick(("",) * 8 + (".", ",")) for _ in range(size)]
        return " ".join(words).capitalize() + pick((".", ".", ".", ""))

    def box(self, tags: str, names: str, inside: str, mark: str = "") -> str:
        tag, name = self.rng.choice(tags.split()), self.rng.choice(names.split())
        if self.plain and tag in ("div", "section"):
            name = f"x{self.rng.randint(1, 99)}"
        kind = self.rng.choice(("class", "class", "id"))
        return f'<{tag}{mark} {kind}="{name}">{inside}</{tag}>' if tag in ("div", "section") or self.rng.random() < 0.4 else f"<{tag}{mark}>{inside}</{tag}>"

    def links(self, low: int, high: int, size: int = 3) -> str:
        items = "".join(f'<li><a href="/x">{self.words(1, size)}</a></li>' for _ in range(self.rng.randint(low, high)))
        return f"<ul>{items}</ul>"

    def furniture(self) -> str:
        """One piece of page furniture that may stand outside or inside the article."""
        p = lambda low, high: f"<p>{self.words(low, high)}</p>"
        return self.rng.choice((
            lambda: self.box("div", "ad ads advert banner promo sponsored", self.words(2, 25)),
            lambda: self.box("div", "ad advertisement promo", p(3, 25)),
            lambda: self.box("aside div", "sidebar related widget", f"<h3>{self.words(1, 3)}</h3>" + self.links(2, 8, 8)),
            lambda: self.box("aside", "sidebar widget promo", p(5, 60)),
            lambda: self.box("form", "newsletter search signup", f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 1)}</button>" + self.rng.choice(("", p(3, 15)))),
            lambda: self.box("div", "share social tags related", self.links(2, 6, 1)),
            lambda: self.box("div section", "cookie-notice notice consent popup", p(5, 40) + f"<button>{self.words(1, 1)}</button>"),
        ))()

    def comments(self) -> str:
        one = lambda: self.box("div li article", "comment reply", f"<p>{self.words(3, 90)}</p>" * self.rng.randint(1, 2))
        return self.box("section div", "comments comment-list disqus replies", f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(self.rng.randint(1, 8))))

    def main_block(self) -> str:
        text = lambda low, high: self.words(low, high)
        return self.rng.choice((
            *(lambda: f"<p data-main>{text(1, 140)}</p>",) * 9,
            lambda: f"<p data-main>{text(1, 4)}</p>",
            lambda: f"<p data-main><b>{text(1, 30)}<br>",
            lambda: f"<h2 data-main>{text(1, 9)}</h2>",
            lambda: "<ul>" + "".join(f"<li data-main>{text(1, 20)}</li>" for _ in range(self.rng.randint(1, 6))) + "</ul>",
            lambda: f"<blockquote data-main>{text(5, 50)}</blockquote>",
            lambda: f'<p data-main>{text(5, 50)} <a href="/y">{text(1, 4)}</a> {text(5, 50)}</p>',
            lambda: f'<p data-main><a href="/y">{text(1, 20)}</a></p>',
            lambda: "<ul>" + "".join(self.rng.choice(('<li data-main><a href="/y">{}</a></li>', "<li data-main>{}</li>")).format(text(1, 12)) for _ in range(self.rng.randint(1, 6))) + "</ul>",
            lambda: f"<figure><img src=x><figcaption data-main>{text(1, 20)}</figcaption></figure>",
            lambda: f"<pre data-main><code>{text(2, 40)}</code></pre>",
            *(lambda: text(3, 80),) * 2,  # directly in the article's element
            lambda: f"<table><tr><td data-main>{text(1, 6)}</td><td data-main>{text(1, 6)}</td></tr></table>",
        ))()

    def page(self) -> str:
        chance, rng = self.rng.random, self.rng
        blocks = [self.main_block() for _ in range(rng.choice((1, 2, 4, 8, 12, 20, 30)))]
        for _ in range(rng.choice((0, 0, 0, 1, 2))):
            blocks.insert(rng.randint(0, len(blocks)), self.furniture())
        title = f"<h1 data-main>{self.words(2, 14)}</h1>"
        inside = title * (chance() < 0.8) + "".join(blocks) + self.comments() * (chance() < 0.1)
        main = self.box("article article article main div section", "content article post entry story article-body post-content main", inside, " data-main")
        for _ in range(rng.choice((0, 0, 1, 2))):
            main = self.box("div main section", "content main page wrapper container", main + self.furniture() * (chance() < 0.3))
        parts = [self.box("nav nav div", "nav menu navbar", self.links(2, 10))] * (chance() < 0.9)
        if chance() < 0.4:
            parts.insert(0, self.box("header div", "header masthead banner", f"<a>{self.words(1, 3)}</a>" + f"<p>{self.words(1, 12)}</p>" * (chance() < 0.5)))
        parts += [self.furniture() for _ in range(rng.choice((0, 1, 1, 2)))] + [main]
        parts += [self.furniture() for _ in range(rng.choice((0, 0, 1, 2)))] + [self.comments()] * (chance() < 0.3)
        if chance() < 0.9:
            parts.append(self.box("footer footer footer div", "footer", rng.choice(("&copy; {}", "<p>&copy; {}</p>")).format(self.words(1, 25)) + self.links(1, 6) * (chance() < 0.3)))
        return "<html><head><title>t</title></head><body>" + "".join(parts) + "</body></html>"
