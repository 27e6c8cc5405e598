"""Generated web pages with known main text, to train the page extractor.

The pages are made up. They mix semantic elements with plain ones, name their parts as web sites do,
leave some end tags out, and surround the article with everything that isn't part of it.
"""

from __future__ import annotations

import random
from html import escape

#: Marks the elements that hold main text; the extractor's features leave it out.
MAIN_MARK = "data-main-text"

#: Names that sites give to the element around the article, and to its parts.
ARTICLE_NAMES = """article article-body article-content post post-body post-content entry entry-content story story-body content
main main-content content-body text body-text page-content blog-post single-post news-article markdown prose""".split()
#: For each kind of surrounding part: its elements, and names that sites give it.
OTHER_PARTS = {
    "menu": ("nav div ul", "nav navbar menu main-menu navigation breadcrumb breadcrumbs topbar tabs site-nav toc pagination pager"),
    "header": ("header div", "header site-header masthead top page-header banner logo branding"),
    "footer": ("footer div", "footer site-footer bottom copyright colophon legal page-footer credits"),
    "sidebar": ("aside div section", "sidebar side aside widget related related-posts recommended popular trending more-stories teaser"),
    "notice": ("div section p dialog", "cookie cookie-notice consent gdpr notice alert message popup modal overlay paywall disclaimer banner-notice"),
    "advert": ("div aside section p", "ad ads advert advertisement adsbox sponsored sponsor promo promotion banner-ad commercial"),
    "form": ("form div section", "form newsletter subscribe signup login search search-form contact-form register poll"),
    "comments": ("section div ol aside", "comments comment comment-list responses replies discussion disqus reader-comments thread feedback"),
    "share": ("div ul", "share social sharing social-links follow tags tag-list meta byline author-box rating toolbar"),
}
_SYLLABLES = "an be con de er fa gen ho in ja ka lo men no or pre que ra sti ta un ver wa xo yt zu é ß ñ".split()


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int) -> str:
        text = [("".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))) for _ in range(max(1, count))]
        text = [w + self.random.choice([",", ".", ""]) if self.random.random() < 0.2 else w for w in text]
        return escape(" ".join(text).capitalize() + self.random.choice([".", ".", "", " | ", "!"]))

    def length(self) -> int:
        return int(min(400, self.random.lognormvariate(3, 1.2)))

    def inline(self, text: str) -> str:
        mark = self.random.choice(["b", "em", "span", "a href='/x'", "i", "strong"])
        kind = self.random.random()
        if kind < 0.15:
            return f"<{mark}>{text}</{mark.split()[0]}>"
        return f"{text} <{mark}>{self.words(2)}</{mark.split()[0]}> {self.words(4)}" if kind < 0.3 else text

    def attributes(self, names: list[str]) -> str:
        kind = self.random.choice(["class", "class", "id"])
        name = self.random.choice(names)
        name = self.random.choice([name, name.replace("-", "_"), f"{name} box", f"{name}-{self.random.randint(1, 9)}", f"col {name}"])
        return f' {kind}="{name}"'

    def block(self, tags: str, main: bool) -> str:
        """One element with text; its end tag may be missing where a browser would add it."""
        tag = self.random.choice(tags.split())
        text = self.inline(self.words(self.length()))
        end = "" if tag in ("p", "li") and self.random.random() < 0.15 else f"</{tag}>"
        return f"<{tag}{' ' + MAIN_MARK if main else ''}>{text}{end}"

    def other(self, kind: str) -> str:
        tags, names = OTHER_PARTS[kind]
        tag = self.random.choice(tags.split())
        named = tag in ("div", "section", "p", "ul", "ol") or self.random.random() < 0.5
        if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and self.random.random() < 0.5:
            links = "".join(f"<li><a href='/{i}'>{self.words(self.random.randint(1, 5))}</a></li>" for i in range(self.random.randint(2, 12)))
            inner = links if tag in ("ul", "ol") else f"<ul>{links}</ul>"
        elif kind == "form":
            inner = f"<label>{self.words(3)}</label><input name='q'><button>{self.words(1)}</button>"
            inner += f"<select><option>{self.words(1)}</option></select>" * (self.random.random() < 0.3)
        elif tag == "p" or self.random.random() < 0.3:
            inner = self.words(self.length() // 2)
        else:
            inner = "".join(self.block("p p div li h3", False) for _ in range(self.random.randint(1, 6)))
        return f"<{tag}{self.attributes(names.split()) if named else ''}>{inner}</{tag}>"

    def article(self) -> str:
        blocks = [self.block("h1 h1 h2", True)] * (self.random.random() < 0.8)
        blocks += [self.block("p p p p p p h2 h3 blockquote pre li td div", True) for _ in range(min(40, 1 + int(self.random.expovariate(0.15))))]
        for kind in ("advert", "share", "comments", "form", "sidebar", "notice"):
            if self.random.random() < 0.15:
                blocks.insert(self.random.randint(1, len(blocks)), self.other(kind))
        tag = self.random.choice(["article", "article", "main", "div", "div", "section", "td"])
        named = tag in ("div", "section", "td") or self.random.random() < 0.4
        inner = "".join(blocks)
        if self.random.random() < 0.3:
            inner = f"<div{self.attributes(ARTICLE_NAMES)}>{inner}</div>"
        return f"<{tag}{self.attributes(ARTICLE_NAMES) if named else ''}>{inner}</{tag}>"

    def page(self) -> str:
        kinds = [k for k in OTHER_PARTS if self.random.random() < 0.55]
        first = [k for k in kinds if k in ("menu", "header", "notice") or k in ("advert", "sidebar", "form") and self.random.random() < 0.5]
        body = "".join([*map(self.other, first), self.article(), *(self.other(k) for k in kinds if k not in first)])
        for _ in range(self.random.choice([0, 0, 1, 2])):
            body = f"<div{self.attributes(['wrapper', 'container', 'page', 'row', 'layout', 'site'])}>{body}</div>"
        return f"<html><head><title>{self.words(5)}</title></head><body>{body}</body></html>"


def sample_pages(count: int, seed: int) -> list[str]:
    """`count` pages, the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
