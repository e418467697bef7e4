"""Made-up web pages whose main text is known, to learn extraction from.

No page here is real: texts are random syllables, and the layouts combine common
ways to mark up an article and what surrounds it.
"""

from __future__ import annotations

import random

_SYLLABLES = "an be con de er for gra hi in jo ka lo mi nu or pla qua re sta ti un ver wo ex ya zu".split()

#: How sites name what they publish and what surrounds it.
CONTENT_NAMES = "article content post entry story main body text page-content prose maintext".split()
AROUND_NAMES = {
    "menu": "nav menu navbar navigation breadcrumb topbar toc tabs".split(),
    "header": "header masthead site-header banner-top logo branding".split(),
    "footer": "footer site-footer copyright legal colophon bottom".split(),
    "aside": "sidebar aside widget related recommended popular trending tags more-stories rail".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo banner adsense".split(),
    "notice": "notice cookie cookies consent alert popup modal privacy gdpr overlay subscribe paywall".split(),
    "form": "form search login newsletter signup contact".split(),
    "comments": "comments comment discussion replies respond disqus reader-comments feedback".split(),
    "share": "share social buttons meta byline toolbar pagination pager".split(),
}
_TAGS = {"menu": ["nav", "ul", "div"], "header": ["header", "div"], "footer": ["footer", "div"],
         "aside": ["aside", "div", "section"], "advert": ["div", "aside", "ins", "section"], "notice": ["div", "section", "dialog"],
         "form": ["form", "div"], "comments": ["section", "div", "ol"], "share": ["div", "ul"]}


class PageMaker:
    """Draws pages; elements of the main text carry the attribute `data-main`."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def sentence(self, most: int = 18) -> str:
        words = ["".join(self.draw.choices(_SYLLABLES, k=self.draw.randint(1, 4))) for _ in range(self.draw.randint(1, most))]
        return " ".join(words).capitalize() + self.draw.choice([".", ".", ".", "?", "!", ""])

    def prose(self, most: int) -> str:
        return " ".join(self.sentence() for _ in range(self.draw.randint(1, most)))

    def named(self, names: list[str]) -> str:
        name = self.draw.choice(names)
        name = self.draw.choice([name, name, f"{name}-{self.draw.choice(['box', 'wrap', 'inner', '1', 'area'])}", f"site-{name}"])
        return self.draw.choice(["", f' class="{name}"', f' class="{name}"', f' class="c{self.draw.randint(1, 9)} {name}"', f' id="{name}"'])

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.sentence(4)}</a>' for i in range(self.draw.randint(2, 9))]
        return self.draw.choice([" ".join(items), "<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>"])

    def around(self, kind: str) -> str:
        tag = self.draw.choice(_TAGS[kind])
        name = self.named(AROUND_NAMES[kind]) if tag in ("div", "section", "ul", "ol", "ins") else self.draw.choice(["", self.named(AROUND_NAMES[kind])])
        if tag in ("div", "section", "ul", "ol", "ins") and not name:
            name = f' class="{self.draw.choice(AROUND_NAMES[kind])}"'
        inside = {
            "menu": self.links, "share": self.links, "header": lambda: f"<h2>{self.sentence(4)}</h2>" + self.draw.choice(["", self.links()]),
            "footer": lambda: self.draw.choice([f"&copy; {self.prose(2)}", f"<p>{self.prose(2)}</p>{self.links()}"]),
            "aside": lambda: f"<h3>{self.sentence(3)}</h3>" + self.draw.choice([self.links(), f"<p>{self.prose(3)}</p>"]),
            "advert": lambda: self.draw.choice([self.prose(3), f'<a href="/x">{self.prose(2)}</a>', f"<p>{self.prose(2)}</p>"]),
            "notice": lambda: f"<p>{self.prose(3)}</p>" + self.draw.choice(["", "<button>OK</button>"]),
            "form": lambda: f"<label>{self.sentence(3)}</label><input><button>{self.sentence(2)}</button>",
            "comments": lambda: f"<h3>{self.sentence(2)}</h3>" + "".join(
                f"<{t}>{self.draw.choice(['', '<b>' + self.sentence(2) + '</b>'])}<p>{self.prose(4)}</p></{t}>"
                for t in [self.draw.choice(["div", "li", "article"])] * self.draw.randint(1, 6)),
        }[kind]()
        return f"<{tag}{name}>{inside}</{tag}>"

    def block(self) -> str:
        kind = self.draw.random()
        if kind < 0.7:
            return f"<p>{self.prose(7)}" + self.draw.choice(["</p>", "</p>", "<br>"])
        if kind < 0.8:
            return f"<h2>{self.sentence(7)}</h2>"
        if kind < 0.87:
            return "<ul>" + "".join(f"<li>{self.sentence()}</li>" for _ in range(self.draw.randint(2, 6))) + "</ul>"
        if kind < 0.92:
            return f"<blockquote><p>{self.prose(3)}</p></blockquote>"
        if kind < 0.96:
            return f"<div>{self.prose(5)}</div>"
        return "<table>" + "".join(f"<tr><td>{self.sentence(3)}</td><td>{self.sentence(3)}</td></tr>" for _ in range(3)) + "</table>"

    def page(self) -> str:
        """One page; the elements that hold the main text and nothing else are marked."""
        parts = [self.draw.choice(["", f"<h1 data-main>{self.sentence(9)}</h1>"])]
        for _ in range(self.draw.choice([1, 2, 3, 5, 8, 13, 20])):
            first, _, rest = self.block().partition(">")
            parts.append(f"{first} data-main>{rest}")
            if self.draw.random() < 0.06:
                parts.append(self.around(self.draw.choice(["advert", "aside", "share", "form", "notice"])))
        tag = self.draw.choice(["article", "article", "main", "div", "div", "section"])
        main = f"<{tag}{self.named(CONTENT_NAMES)}>{''.join(parts)}</{tag}>"
        before = [self.around(k) for k in ("notice", "header", "menu", "advert", "form") if self.draw.random() < 0.5]
        after = [self.around(k) for k in ("share", "comments", "aside", "advert", "notice", "footer") if self.draw.random() < 0.5]
        self.draw.shuffle(before)
        body = "".join(before) + main + "".join(after)
        for _ in range(self.draw.randint(0, 2)):
            body = f'<div class="{self.draw.choice(["page", "wrapper", "container", "row", "layout"])}">{body}</div>'
        return f"<html><head><title>{self.sentence()}</title></head><body>{body}</body></html>"
