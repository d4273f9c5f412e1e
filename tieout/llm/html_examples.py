"""A small synthetic training set for the block classifier, generated from common page layouts.

The classifier uses only counts and structure, so the pages consist of numbered placeholder words.
"""

from itertools import batched, count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.tables import small_table

# The semantic element and CSS class that identify each page region.
_WRAPPERS = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "story": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}
# How a site marks up its regions, in order: semantic elements, CSS classes, mainly the article
# marked, only boilerplate marked, plain divs, and no wrappers.
_STYLES = ("elements", "classes", "mixed", "furnished", "anonymous", "flat")


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate pages as ``html``, labelled with ``main_blocks``, the article's block texts."""
    rng = Random(seed)
    rows = [
        _PageBuilder(rng, _STYLES[i % len(_STYLES)]).compose() for i in range(n_pages)
    ]
    return small_table(spark, rows, "html string, main_blocks array<string>")


class _PageBuilder:
    def __init__(self, rng: Random, style: str):
        self.chance = rng
        self.style = style
        self.numbers = count()
        self.main_blocks = []

    def compose(self) -> tuple[str, list[str]]:
        header = self.some("masthead", "menu", "notice", "advert")
        main = self.wrap("story", self.story()) + self.some("comments", "signup")
        if self.style != "flat" and self.chance.random() < 0.35:
            main = f"<main>{main}</main>"
        footer = self.some("sidebar", "advert", "footer")
        return f"<html><body>{header}{main}{footer}</body></html>", self.main_blocks

    def story(self) -> str:
        parts = [self.content("h1", 1, 14)] if self.chance.random() < 0.9 else []
        tag = "div" if self.style != "flat" and self.chance.random() < 0.15 else "p"
        for _ in range(self.chance.choice([1, 2, 4, 6, 10])):
            parts.append(
                self.content(tag, *self.chance.choice([(1, 9), (10, 40), (25, 200)]))
            )
            variant = self.chance.randrange(14)
            if variant == 0:
                parts.append(self.content("h2", 1, 8) + self.content(tag, 20, 90))
            elif variant == 1:
                parts.append(
                    f"<ul>{''.join(self.content('li', 1, 14) for _ in range(3))}</ul>"
                )
            elif variant == 2:
                cells = "".join(self.content("td", 1, 4) for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr></table>")
            elif variant == 3:
                parts.append(self.wrap("advert", f"<p>{self.link(2, 9)}</p>"))
            elif variant == 4 and self.style in ("elements", "classes"):
                parts.append(self.wrap("advert", self.furniture("advert")))
        if self.style != "flat" and self.chance.random() < 0.2:
            parts = [
                f"<section>{''.join(chunk)}</section>" for chunk in batched(parts, 3)
            ]
        return "".join(parts)

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        if len(words) > 3 and self.chance.random() < 0.25:
            words[0] = f'<a href="/">{words[0]}'
            words[self.chance.randrange(min(8, len(words) // 2))] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def some(self, *regions: str) -> str:
        sampled = [region for region in regions if self.chance.random() < 0.65]
        return "".join(self.wrap(region, self.furniture(region)) for region in sampled)

    def furniture(self, region: str) -> str:
        item_range = range(self.chance.randint(2, 6))
        match region:
            case "masthead":
                tag = self.chance.choice(["h1", "div"])
                make_title = self.chance.choice([self.link, self.words])
                return f"<{tag}>{make_title(1, 3)}</{tag}><p>{self.words(0, 7)}</p>"
            case "menu":
                return f"<ul>{''.join(f'<li>{self.link(1, 2)}</li>' for _ in item_range)}</ul>"
            case "notice":
                return f"<div>{self.words(8, 30)} {self.link(1, 3)}</div>"
            case "sidebar":
                teasers = "".join(f"<li>{self.link(3, 10)}</li>" for _ in item_range)
                return f"<h3>{self.words(1, 3)}</h3><ul>{teasers}</ul><p>{self.words(4, 25)}</p>"
            case "comments":
                comments = (
                    f"<p>{self.link(1, 2)}</p><p>{self.words(2, 70)}</p>"
                    for _ in item_range
                )
                tag = (
                    self.chance.choice(["div", "article"])
                    if self.style == "mixed"
                    else "div"
                )
                heading = f"<h3>{self.words(1, 2)}</h3>"
                return heading + "".join(
                    f"<{tag}>{comment}</{tag}>" for comment in comments
                )
            case "footer":
                return f"{self.words(2, 25)}<div>{self.link(0, 4)}</div>"
        return f"<div>{self.words(2, 30)}</div>"

    def wrap(self, region: str, inner_html: str) -> str:
        element, css_class = _WRAPPERS[region]
        style = self.style
        if style == "mixed":
            style = (
                "elements"
                if region == "story"
                else self.chance.choice(["classes", "anonymous"])
            )
        elif style == "furnished":
            style = (
                "anonymous"
                if region == "story"
                else self.chance.choice(["classes", "elements"])
            )
        start_tags = {
            "elements": element,
            "classes": f'div class="{css_class}"',
            "anonymous": "div",
        }
        if style not in start_tags:
            return inner_html
        return f"<{start_tags[style]}>{inner_html}</{start_tags[style].split()[0]}>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.numbers)}"
            for _ in range(self.chance.randint(min_words, max_words))
        )
