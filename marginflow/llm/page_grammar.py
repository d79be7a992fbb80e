"""Made-up web pages with known main text, from which the block labeller learns.

Pages vary in layout, element names, class names and filler words.  Elements
marked ``data-main`` hold the article, those marked ``data-side`` do not.
"""

from __future__ import annotations

import numpy as np

MAIN = ("article", "article", "article", "main", "main", "div class=content", "div class=post-body", "div id=main",
        "section class=story", "div class=article-text", "div class=entry-content", "div id=content",
        "article class=post", "div")
# Parts of a page that are not its article: elements and the words that are usual in them.
SIDE = {
    "menu": ("nav|ul class=menu|div class=navigation|div id=nav|div class=breadcrumbs|ul class=nav-links",
             "home about contact login search menu products news blog"),
    "header": ("header|div class=header|div id=masthead|div class=top-bar|div class=site-title", "welcome home login"),
    "footer": ("footer|div class=footer|div id=footer|div class=copyright|footer class=site-footer",
               "copyright rights reserved privacy terms imprint ©"),
    "sidebar": ("aside|div class=sidebar|div id=sidebar|div class=widget|div class=related|aside class=recommended",
                "related popular latest more read archive tags"),
    "notice": ("div class=cookie-notice|div class=notice|div id=consent|div class=banner|div class=alert|div class=popup",
               "cookies accept settings consent use we agree"),
    "advert": ("div class=ad|div class=advert|div id=ads|div class=sponsored|div class=promo|ins class=adsbygoogle",
               "buy now sale offer sponsored free"),
    "form": ("form|form class=newsletter|div class=subscribe|form id=search|div class=signup",
             "subscribe email submit name password newsletter"),
    "comments": ("section class=comments|div id=comments|div class=comment|ol class=comment-list|div class=discussion",
                 "reply comment says posted thanks great"),
    "share": ("div class=share|ul class=social|div class=share-buttons", "share tweet follow facebook"),
}
SYLLABLES = "an be con de en fo ga hi in ka lo mi nu or pe qua re sa to ung ver wi ex za é ü".split()


class PageWriter:
    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def pick(self, options):
        return options[int(self.rng.integers(len(options)))]

    def text(self, most: int, words: str = "") -> str:
        """Up to ``most`` words, at times with some of ``words`` among them."""
        own, usual = [], words.split()
        if self.rng.random() < 0.05:  # one word again and again
            return " ".join([self.pick(SYLLABLES) + self.pick(SYLLABLES)] * int(self.rng.integers(1, most + 1)))
        for _ in range(int(self.rng.integers(1, most + 1))):
            made = "".join(self.pick(SYLLABLES) for _ in range(int(self.rng.integers(1, 5))))
            own.append(self.pick(usual) if usual and self.rng.random() < 0.3 else made)
        between = self.pick((" ", " ", " ", " ", " | ", "!! ", "*** "))
        return between.join(own) + self.pick(("", ".", ".", "!"))

    def element(self, name: str, inner: str, mark: str = "") -> str:
        return f"<{name}{mark}>{inner}</{name.split()[0]}>"

    def linked(self, text: str) -> str:
        return self.element("a href=x", text)

    def paragraph(self) -> str:
        bold = self.pick(("", "", "<b>", "<em>"))
        text = self.text(self.pick((4, 40, 80)))
        if self.rng.random() < 0.15:
            text += " " + self.linked(self.text(4)) + " " + self.text(20)
        return f"<p>{bold}{text}" + self.pick(("</p>", "</p>", "<br>", ""))

    def table(self) -> str:
        """Rows of short texts and numbers, at times with a caption, a head row or links."""
        wide, links = int(self.rng.integers(1, 6)), self.rng.random() < 0.2

        def cell(kind: str) -> str:
            text = str(int(self.rng.integers(1, 5000))) if self.rng.random() < 0.4 else self.text(self.pick((2, 8)))
            return self.element(kind, self.linked(text) if links else text)

        rows = ["".join(cell("th" if k == 0 else "td") for _ in range(wide)) for k in range(int(self.rng.integers(1, 7)))]
        if self.rng.random() < 0.4:
            rows[0] = rows[0].replace("th>", "td>")
        body = "".join(self.element("tr", r) for r in rows)
        caption = self.element("caption", self.text(8)) if self.rng.random() < 0.3 else ""
        return self.element(self.pick(("table", "table", "table class=data")),
                            caption + (self.element("tbody", body) if self.rng.random() < 0.5 else body))

    def listing(self) -> str:
        """A list whose items are plain, linked or both, or terms with their meanings."""
        n = int(self.rng.integers(1, 7))
        if self.rng.random() < 0.25:
            return self.element("dl", "".join(self.element("dt", self.text(4)) + self.element("dd", self.text(14))
                                              for _ in range(n)))
        links, most = self.rng.random(), self.pick((2, 3, 3, 6, 12))
        items = [self.linked(self.text(most)) if links < 0.5 else
                 self.linked(self.text(4)) + " " + self.text(8) if links < 0.6 else self.text(12) for _ in range(n)]
        return self.element(self.pick(("ul", "ol")), "".join(self.element("li", x) for x in items))

    def article(self) -> str:
        """A heading and parts of all kinds; some articles are a line or two, some hold hardly a paragraph."""
        parts = [self.element(self.pick(("h1", "h1", "h2")), self.text(10))] if self.rng.random() < 0.85 else []
        prose = self.pick((0.75, 0.75, 0.5))
        for _ in range(int(self.rng.geometric(self.pick((0.2, 0.2, 0.5))))):
            kind = self.rng.random()
            if kind < prose:
                parts.append(self.paragraph())
            elif kind < prose + (1 - prose) * 0.4:
                parts.append(self.listing())
            elif kind < prose + (1 - prose) * 0.7:
                parts.append(self.table())
            elif kind < prose + (1 - prose) * 0.78:
                parts.append(self.element("figure", "<img src=x>" + self.element("figcaption", self.text(12))))
            else:
                parts.append(self.element(self.pick(("h2", "h3", "blockquote", "pre", "div", "hr")), self.text(15)))
        return "".join(parts)

    def side(self, kind: str) -> str:
        names, words = SIDE[kind]
        name = self.pick(names.split("|"))
        if kind in ("menu", "sidebar", "share") and self.rng.random() < 0.8:
            most = self.pick((3, 3, 3, 8))
            links = [self.linked(self.text(most, words)) for _ in range(int(self.rng.integers(1, 9)))]
            inner = "".join(self.element("li", x) for x in links)
            inner = inner if name.startswith("ul") else self.element("ul", inner)
        else:
            paragraphs = [self.text(self.pick((6, 30)), words) for _ in range(int(self.rng.integers(1, 4)))]
            inner = self.pick(("", " ")).join(self.element("p", p) if self.rng.random() < 0.6 else p + "\n"
                                             for p in paragraphs)
        return self.element(name, inner, " data-side")

    def page(self) -> str:
        """One page: its article with other parts before, after and at times inside it."""
        sides = [k for k in SIDE if self.rng.random() < 0.45]
        before = [self.side(k) for k in sides if k not in ("footer", "comments") and self.rng.random() < 0.6]
        after = [self.side(k) for k in sides if k not in ("header", "menu") and self.rng.random() < 0.6]
        inside = self.side(self.pick(("advert", "share", "sidebar", "comments", "form"))) if self.rng.random() < 0.3 else ""
        article = self.article() + inside + (self.article() if inside and self.rng.random() < 0.5 else "")
        if self.rng.random() < 0.12:
            return "<html><body>" + self.laid_out(before, article, after) + "</body></html>"
        main = self.element(self.pick(MAIN), article, " data-main")
        if self.rng.random() < 0.3:
            main = self.element(self.pick(("div class=wrapper", "div id=page", "main", "div class=container")), main)
        return "<html><body>" + "".join(before) + main + "".join(after) + "</body></html>"

    def laid_out(self, before: list[str], article: str, after: list[str]) -> str:
        """A page whose parts stand in the cells of one table."""
        cells = [self.element("td", x) for x in before] + [
            self.element(self.pick(("td", "td", "td class=content", "td valign=top")), article, " data-main")] + [
            self.element("td", x) for x in after]
        rows = [self.element("tr", c) for c in cells] if self.rng.random() < 0.5 else [self.element("tr", "".join(cells))]
        return self.element(self.pick(("table", "table width=100%", "table class=layout")), "".join(rows))
