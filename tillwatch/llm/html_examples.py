"""Generate synthetic pages with known main text, in layouts ranging from semantic HTML to plain divs."""

from __future__ import annotations

import random
from collections.abc import Iterator

# A page region is rendered as a semantic element, a div with a class name, or a div with no hint.
ELEMENT_BY_REGION = {
    "menu": "nav",
    "masthead": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
    "content": "main",
    "subscribe": "form",
}
MARKUP_STYLES = ("elements", "names", "area names", "furniture names", "bare")
EMPTY_ELEMENTS = [
    "<p></p>",
    "<figure><img></figure>",
    "<img>",
    '<a id="top"></a>',
    "<hr>",
    "<br>",
]

# Content wrappers that resemble boilerplate, and a class name made ambiguous by an unrelated word.
WRAPPERS = [
    "<form><input>{}</form>",
    '<div class="content-ad-row">{}</div>',
    '<div class="sidebar-left">{}</div>',
]
AMBIGUOUS_CLASS_TEMPLATE = '<div class="{}-w">{}</div>'


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(MARKUP_STYLES)

    def words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(
            f"w{word_id:06}" for word_id in self._chance.choices(range(10**6), k=count)
        )

    def part(self, region: str, inner_html: str, force_hint: bool = False) -> str:
        style = self._style
        if (style, region) in {
            ("furniture names", "post"),
            ("furniture names", "content"),
            ("area names", "post"),
        }:
            style = "bare"
        if not force_hint and (
            style == "bare" or region != "post" and self._chance.random() < 0.15
        ):
            return f"<div>{inner_html}</div>"
        if style == "elements" and region in ELEMENT_BY_REGION:
            return f"<{ELEMENT_BY_REGION[region]}>{inner_html}</{ELEMENT_BY_REGION[region]}>"
        if self._chance.random() < 0.1:
            return AMBIGUOUS_CLASS_TEMPLATE.format(
                f"{region} share" if region in ("post", "content") else region,
                inner_html,
            )
        return f'<div class="{region}">{inner_html}</div>'

    def links(self) -> str:
        max_words = self._chance.choice([2, 2, 9])
        links = [
            f'<a href="#">{self.words(1, max_words)}</a>'
            for _ in range(self._chance.randint(2, 9))
        ]
        if self._chance.random() < 0.3:
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def comments(self) -> str:
        comments = (
            f'<div><div><a href="#">{self.words(1, 2)}</a></div><p>{self.words(3, 30)}</p></div>'
            for _ in range(self._chance.randint(1, 5))
        )
        return f"<h3>{self.words(1, 2)}</h3>{''.join(comments)}"

    def article(self) -> tuple[str, str]:
        rng = self._chance
        # A short block can only be distinguished from its surroundings when markup delimits the article.
        max_empty_elements = 20 if self._style in ("elements", "names") else 1
        blocks = [self.words(1, rng.choice([1, 12]))]
        markup = f"<h1>{blocks[0]}</h1>"
        paragraph_template = rng.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        for _ in range(rng.randint(1, 12)):
            draw = rng.random()
            if rng.random() < 0.3:
                markup += rng.choice(EMPTY_ELEMENTS) * rng.randint(
                    1, max_empty_elements
                )
            if draw < 0.08:
                markup += self.part(
                    "ad", rng.choice([self.words(2, 15), self.links()]), True
                )
            if draw > 0.9:
                blocks += (
                    items := [self.words(1, 12) for _ in range(rng.randint(2, 5))]
                )
                outer_tag, inner_tag = rng.choice([("ul", "li"), ("table", "td")])
                markup += f"<{outer_tag}>{''.join(f'<{inner_tag}>{item}</{inner_tag}>' for item in items)}</{outer_tag}>"
                continue
            block_template = "<h2>{}</h2>" if draw > 0.82 else paragraph_template
            texts = [
                self.words(1, rng.choice([1, 6, 30, 60]))
                for _ in range(rng.randint(1, 3))
            ]
            blocks.append(" ".join(texts))
            inline_templates = ["{}"] * 6 + [
                "<b>{}</b>",
                "<em>{}</em>",
                '<a href="#">{}</a>',
            ]
            block_html = block_template.format(
                " ".join(rng.choice(inline_templates).format(text) for text in texts)
            )
            if (
                block_template == paragraph_template
                and len(blocks[-1].split()) > 12
                and rng.random() < 0.15
            ):
                blocks.insert(-1, self.words(1, 4))
                block_html = AMBIGUOUS_CLASS_TEMPLATE.format(
                    "social", f"<h2>{blocks[-2]}</h2>{block_html}"
                )
            markup += block_html
        return self.part("post", markup), "\n".join(blocks)

    def some(self, **regions: str) -> str:
        sampled_regions = (region for region in regions if self._chance.random() < 0.6)
        return "".join(self.part(region, regions[region]) for region in sampled_regions)

    def page(self) -> tuple[str, str]:
        article_html, main_text = self.article()
        top_html = self.some(
            cookie=f"<p>{self.words(8, 30)}</p><button>{self.words(1, 2)}</button>",
            masthead=f"<h1>{self.words(1, 3)}</h1>",
            menu=self.links(),
            ad=self.words(2, 15),
        )
        bottom_html = self.some(
            sidebar=f"<h3>{self.words(1, 3)}</h3>{self.links()}<p>{self.words(3, 30)}</p>",
            subscribe=f"<p>{self.words(3, 12)}</p><input><button>{self.words(1, 2)}</button>",
            footer=self._chance.choice(["", self.links()]) + self.words(3, 20),
        )
        content_html = self.part(
            "content",
            article_html + self.some(related=self.links(), comments=self.comments()),
        )
        has_article_markup = self._style in ("elements", "names")
        wrapper = (
            self._chance.choice(WRAPPERS[: 3 if has_article_markup else 2])
            if self._chance.random() < 0.2
            else "{}"
        )
        body = self._chance.choice(
            [
                wrapper.format(top_html + content_html + bottom_html),
                top_html + wrapper.format(content_html) + bottom_html,
            ]
        )
        return f"<html><body>{body}</body></html>", main_text


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and expected main text."""
    rng = random.Random(seed)
    return (_PageGenerator(rng).page() for _ in range(count))
