"""Generate synthetic training pages for the block labeller: sampled text in random layouts with known labels.

Crawled markup only provides labels for well-structured pages. These layouts cover the missing cases:
sections identifiable only by class name or only by structure and position, and articles whose
wrappers and sections have misleading names.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from random import Random

import numpy as np

from wattledger.llm.blocks import Block, parse_blocks

# Private-use character prefixed to each article block and stripped once the labels are extracted.
_MAIN_TEXT_MARKER = "\ue000"

# Section type -> (semantic HTML tag if one exists, typical class name).
_PAGE_SECTIONS = {
    "menu": ("nav", "menu"),
    "header": ("header", "site-header"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "notice": ("dialog", "cookie-notice"),
    "advert": (None, "ad"),
    "comments": (None, "comments"),
}

# Page-level wrappers whose tag or class name wrongly suggests boilerplate.
_MISLEADING_WRAPPERS = [
    "<form>{}</form>",
    *(
        f"<div class=has-{name}>{{}}</div>"
        for name in ("sidebar", "ad", "nav", "modal")
    ),
]


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.rng = words, rng
        self.style = rng.choice(["elements", "elements", "names", "names", "bare"])
        self.box = (
            rng.choice(["div", "div", "div", "td"]) if self.style == "bare" else "div"
        )

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.rng.random() < probability else ""

    def text(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.rng.random())
        start = self.rng.randrange(len(self.words))
        text = html.escape(
            " ".join(
                self.words[(start + offset) % len(self.words)]
                for offset in range(num_words)
            )
        )
        return text + self.maybe(0.8 if max_words > 12 else 0.1, ".")

    def topic(self, probability: float) -> str:
        return self.maybe(probability, " id=related")

    def link(self) -> str:
        return f'<a href="/">{self.text(1, 6)}</a>'

    def links(self) -> str:
        links = [self.link() for _ in range(self.rng.randint(2, 7))]
        return self.rng.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def prose(self, max_paragraphs: int, max_words: int) -> str:
        tag = self.rng.choice(["p", "p", "div"])
        return "".join(
            f"<{tag}>{self.text(4, max_words)}</{tag}>"
            for _ in range(self.rng.randint(1, max_paragraphs))
        )

    def comment(self) -> str:
        tag = self.rng.choice(
            ["div", "div", "li", "article" if self.style == "elements" else "div"]
        )
        author = self.rng.choice([self.link(), self.text(1, 5)])
        byline = self.maybe(
            0.9 if self.style == "bare" else 0.5, f"<div>{author}</div>"
        )
        return (
            f"<{tag}>{byline}{self.prose(2, 120)}{self.maybe(0.3, self.link())}</{tag}>"
        )

    def part(self, section_type: str, outside_article: bool = False) -> str:
        heading = self.maybe(0.5, f"<h3>{self.text(1, 4)}</h3>")
        if section_type == "menu":
            body = self.links()
        elif section_type == "header":
            body = self.maybe(0.5, f"<h1>{self.text(1, 4)}</h1>")
            body += self.maybe(0.5, self.prose(1, 15)) + self.maybe(0.6, self.links())
        elif section_type == "comments":
            body = heading + "".join(
                self.comment() for _ in range(self.rng.randint(1, 6))
            )
        elif section_type == "sidebar":
            body = (
                heading
                + self.maybe(0.5, self.prose(2, 80))
                + self.maybe(0.8, self.links())
            )
        elif section_type == "form":
            body = heading + self.maybe(0.5, self.prose(1, 30))
            body += (
                f"<label>{self.text(1, 4)}</label><button>{self.text(1, 2)}</button>"
            )
        else:
            body = self.rng.choice([self.text(3, 40), self.prose(2, 60)]) + self.maybe(
                0.3, self.links()
            )
        semantic_tag, class_name = _PAGE_SECTIONS[section_type]
        if self.style == "bare":
            return f"<{self.box}>{body}</{self.box}>"
        if self.style == "elements" and outside_article and self.rng.random() < 0.2:
            # Even when the article uses semantic markup, the surrounding sections often do not.
            return self.rng.choice(
                ["<div{}>{}</div>", "<section{}>{}</section>"]
            ).format(self.topic(0.4), body)
        if self.style == "elements" and semantic_tag and self.rng.random() < 0.8:
            return f"<{semantic_tag}>{body}</{semantic_tag}>"
        tag = self.rng.choice(
            ["div", "div", "section", "p" if "<" not in body else "div"]
        )
        return f"<{tag} {self.rng.choice([f'class={class_name}'] * 19 + ['hidden'])}>{body}</{tag}>"

    def passage(self, tag: str) -> str:
        block_type = self.rng.choices(
            [tag, "h2", "li", "blockquote", "td", "aside", "figure"],
            [30, 3, 2, 1, 0.5, 3, 3],
        )[0]
        if block_type == "aside":
            boilerplate_type = self.rng.choice(
                ["advert", "sidebar", "form", "notice", "menu"]
            )
            return "" if self.style == "bare" else self.part(boilerplate_type)
        if block_type == "figure":
            templates = [
                "<figure><figcaption>{}</figure>",
                "<blockquote><p>{}</blockquote>",
                "<pre>{}</pre>",
            ]
            templates += ["<p><a>{}</a></p>"] * (0 if self.style == "bare" else 3)
            return self.rng.choice(templates).format(
                _MAIN_TEXT_MARKER + self.text(1, 30)
            )
        if block_type in ("li", "td"):
            items = "".join(
                f"<{block_type}>{_MAIN_TEXT_MARKER}{self.text(1, 30)}</{block_type}>"
                for _ in range(self.rng.randint(2, 5))
            )
            return (
                f"<ul>{items}</ul>"
                if block_type == "li"
                else f"<table><tr>{items}</tr></table>"
            )
        text = (
            self.text(1, 8)
            if block_type == "h2"
            else self.text(self.rng.choice([1, 20, 20]), 200)
        )
        return f"<{block_type}>{_MAIN_TEXT_MARKER}{text} {self.maybe(0.15, self.link() + ' ' + self.text(2, 20))}</{block_type}>"

    def article(self) -> str:
        tag, has_markup_hints = (
            self.rng.choice(["p", "p", "p", "div"]),
            self.style != "bare",
        )
        title = _MAIN_TEXT_MARKER + self.text(2, 12)
        header_with_byline = (
            f"<header><h1>{title}</h1><p>{self.text(2, 6)}</header>" * has_markup_hints
        )
        headline = self.rng.choice(
            [f"<h1>{title}</h1>"] * 5 + ["", f"<h2>{title}</h2>", header_with_byline]
        )
        body = f"<{tag}>{_MAIN_TEXT_MARKER}{self.text(15, 200)}</{tag}>"
        body += "".join(
            self.passage(tag) for _ in range(round(20 ** self.rng.random()) - 1)
        )
        for _ in range(self.rng.choice([0, 0, 0, 1, 3]) * has_markup_hints):
            section = f"<h2>{_MAIN_TEXT_MARKER}{self.text(1, 8)}</h2><{tag}>{_MAIN_TEXT_MARKER}{self.text(15, 200)}</{tag}>"
            body += f"<section{self.topic(0.6)}>{section}{self.maybe(0.5, self.passage(tag))}</section>"
        body = headline + self.rng.choice(
            [body, body, body, f"<div>{body}</div>", f"<section>{body}</section>"]
        )
        body += self.maybe(0.15 * has_markup_hints, self.part("footer")) + self.maybe(
            0.15 * has_markup_hints, self.part("comments")
        )
        if self.style == "elements":
            tag = self.rng.choice(["article", "article", "main"])
            return f"<{tag}{self.maybe(0.2, ' class=post')}>{body}</{tag}>"
        if not has_markup_hints and self.rng.random() < 0.3:
            return body
        return f"<{self.box}{self.maybe(0.8 * has_markup_hints, ' class=content')}>{body}</{self.box}>"

    def markup(self) -> str:
        def sample_sections(**probabilities: float) -> str:
            return "".join(
                self.part(section_type, True)
                for section_type, p in probabilities.items()
                if self.rng.random() < p
            )

        content = (
            sample_sections(advert=0.3)
            + self.maybe(0.97, self.article())
            + sample_sections(advert=0.2, comments=0.5, form=0.2)
        )
        content = (
            sample_sections(sidebar=0.2)
            + self.rng.choice([content, f"<div>{content}</div>"])
            + sample_sections(sidebar=0.5)
        )
        main_wrapper = (
            "<main>{}</main>" if self.style == "elements" else "<div id=main>{}</div>"
        )
        wrappers = ["{}", "{}", "<div>{}</div>", main_wrapper]
        content = self.rng.choice(wrappers[: 3 if self.style == "bare" else 4]).format(
            content
        )
        top = sample_sections(notice=0.3, header=0.6, menu=0.8)
        bottom = sample_sections(footer=0.9, notice=0.15)
        outer_wrapper = (
            self.rng.choice(_MISLEADING_WRAPPERS)
            if "<h1>" in content and self.rng.random() < 0.25
            else "{}"
        )
        body_variants = top + outer_wrapper.format(
            content
        ) + bottom, outer_wrapper.format(top + content + bottom)
        return f"<html><body>{self.rng.choice(body_variants)}"


def generate_random_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], np.ndarray]:
    """Generate a page from `words` and return its blocks with a boolean mask of the article blocks."""
    blocks = parse_blocks(_PageGenerator(words, rng).markup())
    labels = np.array(
        [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks], bool
    )
    return [
        block._replace(
            text=block.text.removeprefix(_MAIN_TEXT_MARKER) or _MAIN_TEXT_MARKER
        )
        for block in blocks
    ], labels
