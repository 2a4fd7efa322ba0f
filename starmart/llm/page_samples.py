"""Labelled web pages to train the main-text model on.

The pages are generated: sites differ in the elements and class names that hold the
article, the menus, notices and comments, and in what stands around it. Every element of
an article's own text carries the attribute ``data-main``.
"""

from __future__ import annotations

import random

MAIN = " data-main"
WORDS = ("time year people way day man thing woman life child world school state family student group country "
         "problem hand part place case week company system program question work government number night point "
         "home water room mother area money story fact month lot right study book eye job word business issue side "
         "kind head house service friend father power hour game line end member law car city community name").split()
ARTICLES = (("article", ""), ("main", ""), ("div", "content"), ("div", "post-content"), ("div", "entry"),
            ("section", "article-body"), ("div", "story"), ("div", "main-text"), ("td", ""), ("div", ""))
MENUS = (("nav", ""), ("ul", "menu"), ("div", "navbar"), ("div", "breadcrumbs"), ("header", ""), ("div", "header"), ("div", "topbar"))
ASIDES = (("aside", ""), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("section", "newsletter"), ("div", "share"))
ADVERTS = (("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "banner"), ("div", "sponsored"), ("aside", "promo"))
NOTICES = (("div", "cookie-notice"), ("div", "consent"), ("div", "notice"), ("div", "alert"), ("div", "popup"))
COMMENTS = (("div", "comments"), ("section", "comment-list"), ("ol", "comments"), ("div", "disqus"), ("div", "responses"))
FOOTERS = (("footer", ""), ("div", "footer"), ("div", "copyright"), ("div", "legal"))
FORMS = (("form", ""), ("form", "search"), ("form", "login"))


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        # Lengths spread over the orders of magnitude, as real blocks' do
        n = round(least * (most / least) ** self.random.random())
        return " ".join(self.random.choices(WORDS, k=n)).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(2, 25) + self.random.choice("...?!") for _ in range(self.random.randint(1, most)))

    def element(self, kind: tuple[str, str], inside: str, mark: str = "") -> str:
        tag, name = kind
        attribute = f' {self.random.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f"<{tag}{attribute}{mark}>{inside}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(self.random.randint(2, 8))]
        if self.random.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return " | ".join(items)

    def paragraph(self) -> str:
        style = self.random.random()
        if style < 0.08:
            return f"<p{MAIN}><b>{self.sentences(3)}<br>"
        if style < 0.16:
            return f"<ul{MAIN}>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(3)) + "</ul>"
        if style < 0.24:
            return f"<h2{MAIN}>{self.words(1, 8)}</h2>"
        if style < 0.3:
            return f"<blockquote{MAIN}>{self.sentences(3)}</blockquote>"
        link = f' <a href="/x">{self.words(1, 4)}</a> {self.words(2, 9)}.' if style > 0.85 else ""
        return f"<p{MAIN}>{self.sentences(7)}{link}</p>"

    def boilerplate(self, kinds: tuple, text: str) -> str:
        inside = text if self.random.random() < 0.5 else f"<p>{text}</p>"
        return self.element(self.random.choice(kinds), inside)

    def comments(self) -> str:
        one = lambda: f'<div class="comment"><p>{self.sentences(4)}</p></div>'
        return self.element(self.random.choice(COMMENTS), "".join(one() for _ in range(self.random.randint(1, 4))))

    def page(self) -> str:
        chance = lambda p: self.random.random() < p
        advert = lambda: self.boilerplate(ADVERTS, self.sentences(3))
        body = [f"<h1{MAIN}>{self.words(1, 12)}</h1>"] if chance(0.9) else []
        for _ in range(self.random.randint(1, 9)):
            body.append(self.paragraph())
            if chance(0.06):
                body.append(advert())
        if chance(0.12):
            body.append(self.comments())
        if chance(0.1):
            body.append(self.boilerplate(ASIDES, self.links()))
        before = [self.element(self.random.choice(MENUS), self.links()) for _ in range(self.random.randint(1, 2))]
        before += [advert()] * chance(0.6) + [self.boilerplate(NOTICES, self.sentences(2))] * chance(0.4)
        after = [self.comments()] * chance(0.35) + [self.boilerplate(ASIDES, self.links() if chance(0.6) else self.sentences(3))] * chance(0.5)
        after += [self.boilerplate(FORMS, f"<label>{self.words(1, 4)}</label><button>{self.words(1, 2)}</button>")] * chance(0.3)
        self.random.shuffle(before)
        self.random.shuffle(after)
        footer = self.boilerplate(FOOTERS, f"&copy; {self.words(1, 3)} &middot; {self.sentences(2)}") if chance(0.8) else ""
        if chance(0.3):
            after = []
        article = self.element(self.random.choice(ARTICLES), "".join(body))
        return (f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{article}"
                f"{''.join(after)}{footer}</body></html>")


def labelled_pages(n: int = 600, seed: int = 0) -> list[str]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(n)]
