"""Synthetic training pages for when no labelled data is available: filler articles in common site layouts.

A page identifies its regions with HTML5 tags, with descriptive class names, or not at all, so the model has to
learn from tags, class names and text structure. The filler is placeholder text, keeping the model language-agnostic.
"""

import random
from collections.abc import Callable

# Maps each page region to its HTML5 tag and common class names.
PAGE_REGIONS = {
    "menu": ("nav", "nav navbar menu main-menu breadcrumbs pagination"),
    "header": ("header", "header site-header masthead top"),
    "title": ("header", "entry-header article-head post-header"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "sidebar": ("aside", "sidebar widget related-posts rail trending"),
    "notice": ("div", "cookie-banner consent notice modal"),
    "advert": ("div", "ad ads advert sponsored promo ad-slot"),
    "form": ("form", "newsletter search subscribe login"),
    "share": ("footer", "share social tags post-meta"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply item"),
    "main": ("main", "main content page container"),
    "article": ("article", "article post story entry content"),
    "body": ("div", "entry-content article-body text"),
}
NOTICES = (
    "We use cookies.",
    "Subscribe today!",
    "Advertisement",
    "Sponsored",
    "All rights reserved.",
    "© 2020",
)

_SECTION_TEMPLATES = [
    "<section>{}</section>",
    "<div>{}</div>",
    "<div><div>{}</div></div>",
]
_FILLER_WORDS = "a in do et non sed amet elit enim dolor ipsum lorem magna tempor aliqua veniam commodo voluptate".split()


class _PageBuilder:
    """Builds one random page and records its main text lines as ground truth."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choices(
            ["tags", "names", "mixed", "bare"], [3, 3, 3, 2]
        )[0]
        self.main_lines: list[str] = []

    def in_style(self, style: str, render: Callable[[], str]) -> str:
        previous_style, self.style = self.style, style
        html, self.style = render(), previous_style
        return html

    def maybe(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(
            render() for render in renderers if self.random.random() < probability
        )

    def several(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        # The numeric suffix avoids collisions between main text lines and boilerplate.
        return " ".join(self.random.choices(_FILLER_WORDS, k=count)).capitalize() + str(
            self.random.randrange(1000)
        )

    def sentence(self, min_words: int = 3, max_words: int = 30) -> str:
        return self.words(min_words, max_words) + self.random.choice(
            ["."] * 5 + ["", "!", ":"]
        )

    def notice(self) -> str:
        return f"{self.maybe(0.6, lambda: self.random.choice(NOTICES))} {self.sentence(1, 25)}".strip()

    def part(self, region: str, inner_html: str) -> str:
        tag, class_names = PAGE_REGIONS[region]
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        use_semantic_tag = (
            self.style == "tags" or self.style == "mixed" and self.random.random() < 0.5
        )
        if (
            use_semantic_tag
            and tag not in ("div", "section")
            and self.random.random() < 0.7
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if use_semantic_tag else "div"
        if region == "advert" and "<" not in inner_html:
            return f'<p><ins class="{self.random.choice(class_names.split())}">{inner_html}</ins></p>'
        return f'<{tag} class="{self.random.choice(class_names.split())}">{inner_html}</{tag}>'

    def loose(self, text: str) -> str:
        return self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def links(self, max_words: int = 3) -> str:
        item, wrapper = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 2 + [("{} | ", "<div>{}</div>")]
        )
        return wrapper.format(
            self.several(
                lambda: item.format(f"<a href=/>{self.words(1, max_words)}</a>"), 2, 5
            )
        )

    def comment(self) -> str:
        author = self.maybe(0.7, lambda: f"<div>{self.words(1, 3)}</div>")
        reply = self.maybe(0.4, lambda: "<div><a href=/>Reply</a></div>")
        return self.part("comment", author + self.loose(self.sentence(3, 90)) + reply)

    def side_part(self, *regions: str) -> str:
        region = self.random.choice(regions)
        heading = self.maybe(0.5, lambda: f"<h3>{self.words(1, 3)}</h3>")
        if region in ("menu", "share"):
            return self.part(region, self.links())
        if region == "comments":
            return self.part(region, heading + self.several(self.comment, 1, 4))
        if region == "sidebar":
            inner_html = self.maybe(
                0.5, lambda: self.loose(self.sentence(8, 70))
            ) or self.links(9)
            return self.part(region, heading + inner_html)
        if region == "header":
            template = self.random.choice(
                ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "<a href=/>{}</a>"]
            )
            return self.part(
                region,
                template.format(self.words(1, 6))
                + self.maybe(0.5, lambda: self.side_part("menu")),
            )
        return self.part(
            region, self.loose(self.notice()) + self.maybe(0.25, self.links)
        )

    def line(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = (
            f"<a href=/>{first_word}</a>{space}{rest}"
            if self.random.random() < 0.15
            else text
        )
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def passage(self, tag: str) -> str:
        renderer_weights = {
            lambda: self.line(tag, self.sentence(10, 120)): 12,
            lambda: self.line(tag, self.sentence(1, 10)): 3,
            lambda: self.line(tag, self.notice()): 1,
            lambda: self.line("h2", self.words(1, 8)): 2,
            lambda: self.line(
                self.random.choice(["blockquote", "pre", "figcaption", "dd", "dt"]),
                self.sentence(),
            ): 2,
            lambda: f"<ul>{self.several(lambda: self.line('li', self.sentence(1, 20)), 2, 3)}</ul>": 1,
            lambda: f"<table><tr>{self.line('th', self.words(1, 3))}{self.line('td', self.words(1, 9))}</table>": 0.5,
            lambda: self.in_style(
                "mixed",
                lambda: self.side_part("advert", "advert", "sidebar", "form", "notice"),
            ): 2,
        }
        return self.random.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def article(self) -> str:
        tag = self.random.choice(["p"] * 8 + ["div", "br"])
        title = self.maybe(
            0.9,
            lambda: self.line(
                self.random.choice(["h1"] * 5 + ["h2"]), self.sentence(1, 14)
            ),
        )
        title = self.maybe(0.3, lambda: self.part("title", title)) or title
        body = self.line(tag, self.sentence(1 if self.style != "bare" else 40, 120))
        section = self.random.choice(["{}"] * 6 + _SECTION_TEMPLATES)
        body = section.format(body + self.several(lambda: self.passage(tag), 0, 3))
        body += self.several(
            lambda: section.format(self.several(lambda: self.passage(tag), 1, 3)), 0, 3
        )
        body = self.maybe(0.3, lambda: self.part("body", body)) or body
        footer = self.maybe(
            0.4 * (self.style != "bare"),
            lambda: self.side_part("share", "comments", "footer", "menu"),
        )
        return self.part("article", title + body + footer)

    def html(self) -> str:
        def sample_regions(probability: float, *regions: str) -> str:
            return "".join(
                self.side_part(region)
                for region in regions
                if self.random.random() < probability
            )

        def sample_bare_notice() -> str:
            return self.maybe(0.25, lambda: f"<div>{self.loose(self.notice())}</div>")

        if self.random.random() < 0.05:
            return self.line(
                self.random.choice(["p", "div", "br"]), self.sentence(1, 30)
            )
        if self.random.random() < 0.08 and self.style != "bare":
            return sample_regions(
                0.25, "menu", "notice", "advert", "form", "sidebar", "footer"
            )
        after_article = "comments", "sidebar"
        main = sample_regions(0.2, "menu", "advert") + self.article()
        main += self.in_style(
            "bare", lambda: sample_regions(0.1, *after_article)
        ) or sample_regions(0.35, *after_article)
        main = self.maybe(0.4, lambda: self.part("main", main)) or main
        columns = [main, sample_regions(0.5, "sidebar")]
        self.random.shuffle(columns)
        layout = self.random.choice(
            ["{}{}"] * 4 + ["<div>{}{}</div>"] * 3 + ["<table><tr><td>{}<td>{}</table>"]
        )
        top = (
            sample_regions(0.3, "notice")
            + sample_regions(0.6, "header", "menu")
            + sample_regions(0.3, "advert")
            + sample_bare_notice()
        )
        bottom = (
            sample_bare_notice()
            + sample_regions(0.2, "comments", "form")
            + sample_regions(0.85, "footer")
            + sample_regions(0.15, "notice")
        )
        return f"<html><body>{top}{layout.format(*columns)}{bottom}</body></html>"


def generate_labelled_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    builder = _PageBuilder(seed)
    html = builder.html()
    return html, "\n".join(builder.main_lines)
