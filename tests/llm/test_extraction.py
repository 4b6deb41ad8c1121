"""Tests for main-text extraction from HTML. The pages defined here are synthetic."""

from __future__ import annotations

from html.parser import HTMLParser
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import sort_rows, prose
from wattledger.llm import lstm
from wattledger.llm.blocks import extract_features, parse_blocks
from wattledger.llm.corpus import read_table
from wattledger.llm.extraction import (
    extract_text,
    fit_labeller,
    infer_labels_from_markup,
)
from wattledger.llm.layouts import generate_random_page
from wattledger.llm.queries import main_texts

ARTICLE_BLOCKS = [
    "A headline of some words",
    *(f"{prose(number, 45 + 10 * number)}." for number in range(4)),
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in prose("menu", 6).split()
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><div><a href=/u>reader{n}</a></div><p>{prose(-n, 30)}.</p></div>"
    for n in range(1, 4)
)
PAGES = [
    f"<header><h1>The Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<aside><p>{prose('pull', 30)}</p>"
    f"</aside></article><section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>"
    "<footer><p>All rights kept.</p></footer>",
    f"<div class='cookie-bar'>We use cookies to make this site work for you.</div><div id=navbar>{LINKS}</div>"
    f"<div class='entry-content'>{BODY}</div><div class=sidebarWidget><p>{prose('about', 50)}.</p></div>"
    f"<div class='comment-list'>{COMMENTS_HTML}</div><form><label>Your mail</label><button>Send</button></form>",
    f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>{COMMENTS_HTML}</div><div class=x4>{LINKS}</div>",
]


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(read_table(spark, small_dir, "pages"))


def table(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.withColumns({"text": lit("clash"), "drawn_hash": lit(1)})


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> c<br>d\n\t e </p><p> </p><p>&lt;f&gt; &amp;amp; &#233;&#x1F600;",
            ["ab c d e", "<f> &amp; é😀"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<div title="a>b">1 < 2<p><b>open<p>next</div>tail</p>more<img alt=x',
            ["1 < 2", "open", "next", "tail", "more"],
        ),
        ("<UL><li>a<li><a>b</a> c</UL><script>never closed <p>x", ["a", "b c"]),
    ],
)
def test_parses_malformed_html_into_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64)
        for name, values in lstm.init_weights(5, 4, 3, rng).items()
    }
    weights["embed_bias"] += 0.1
    sequences = [rng.normal(size=(length, 5)) for length in (4, 1, 6)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]

    def compute_loss():
        forward = lstm.ForwardPass(weights, sequences)
        return (
            np.logaddexp(0, forward.logits) - forward.padded(labels) * forward.logits
        )[forward.real].mean()

    for name, gradient in (
        lstm.ForwardPass(weights, sequences).gradients(labels).items()
    ):
        base_loss = compute_loss()
        direction = rng.normal(size=gradient.shape)
        weights[name] += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-6
        )


def test_lstm_uses_bidirectional_context():
    rng = np.random.default_rng(1)
    sequences = [
        np.eye(2, dtype=np.float32)[(rng.random(10) < 0.2).astype(int)]
        for _ in range(700)
    ]
    labels = [
        (np.cumsum(flags) > 0) & (np.cumsum(flags[::-1])[::-1] > 0)
        for flags in (s[:, 1] for s in sequences)
    ]
    weights = lstm.fit(sequences[:600], labels[:600], 10, rng)
    assert (
        np.mean(np.array(lstm.predict(weights, sequences[600:])) == labels[600:]) > 0.98
    )


def test_labeller_generalises_to_unseen_layouts(labeller):
    rng = Random(99)
    blocks, labels = zip(
        *(generate_random_page(prose("other", 5_000).split(), rng) for _ in range(300)),
        strict=True,
    )
    assert (
        np.mean(
            np.concatenate(lstm.predict(labeller, extract_features(blocks)))
            == np.concatenate(labels)
        )
        > 0.97
    )


def test_extraction_matches_markup_labels_on_held_out_pages(
    spark, medium_dir, labeller
):
    pages = read_table(spark, medium_dir, "pages")
    texts = dict(extract_text(pages, labeller).select("page_id", "text").collect())
    for page in pages.collect():
        blocks = parse_blocks(page.html)
        expected = [
            block.text
            for block, is_main in zip(
                blocks, infer_labels_from_markup(blocks), strict=True
            )
            if is_main
        ]
        assert texts[page.page_id] == "\n\n".join(expected)


class ArticleParser(HTMLParser):
    """Standard-library reference parser that extracts headings and paragraphs from a well-formed `<article>`."""

    def __init__(self, page: str):
        super().__init__()
        self.blocks, self.open = [], set()
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.open.add(tag)
        if tag in ("h1", "h2", "p"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.open.discard(tag)

    def handle_data(self, text):
        if "article" in self.open and self.open & {"h1", "h2", "p"}:
            self.blocks[-1] += text


def test_main_texts_matches_reference_parser(spark, medium_dir):
    texts = dict(main_texts(spark, medium_dir).select("page_id", "text").collect())
    for page in read_table(spark, medium_dir, "pages").collect():
        blocks = (" ".join(block.split()) for block in ArticleParser(page.html).blocks)
        assert texts[page.page_id] == "\n\n".join(filter(None, blocks))


def test_preserves_text_despite_misleading_markup_and_inline_svg(spark, labeller):
    def wrap_in_section(section_id: str) -> str:
        return (
            BODY.replace(
                f"<p>{ARTICLE_BLOCKS[3]}",
                f"<section id={section_id}><p>{ARTICLE_BLOCKS[3]}",
            )
            + "</section>"
        )

    bodies = [
        wrap_in_section("related-work"),
        wrap_in_section("discussion"),
        BODY.replace("<h1>", '<h1 id="binary-search">'),
    ]
    bodies += [BODY.replace("<p>", '<p title="the hidden cost" data-id=ad>')]
    bodies += [
        BODY.replace(".</p>", f"{svg}.</p>")
        for svg in ("<svg><text>icon</text></svg>", "<svg/>")
    ]
    wrappers = [
        '<div class="page has-sidebar">{}</div>',
        '<div class="layout no-sidebar">{}</div>',
        "<form>{}</form>",
    ]
    page = f"<nav>{LINKS}</nav><article>{{}}</article><aside><p>{prose('about', 50)}.</p></aside>"
    page += f"<section id=comments>{COMMENTS_HTML}</section>"
    pages = [
        *map(page.format, bodies),
        *(wrapper.format(page.format(BODY)) for wrapper in wrappers),
    ]
    result = extract_text(
        table(spark, [(page_id, "u", page) for page_id, page in enumerate(pages)]),
        labeller,
    )
    assert dict(result.select("page_id", "text").collect()) == dict.fromkeys(
        range(len(pages)), "\n\n".join(ARTICLE_BLOCKS)
    )


def test_extracts_text_from_sample_pages_and_edge_cases(spark, labeller):
    paragraphs = [prose(seed, 20) for seed in range(3_000)]
    article_text = "\n\n".join(ARTICLE_BLOCKS)
    cases = [(page_id, "u", page, article_text) for page_id, page in enumerate(PAGES)]
    cases += [
        (5, None, None, ""),
        (6, "u", "", ""),
        (None, "u", f"<nav>{LINKS}</nav>", ""),
        cases[0],
    ]
    cases += [
        (
            7,
            "u",
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}",
            "\n\n".join(paragraphs),
        )
    ]
    result = extract_text(table(spark, [case[:3] for case in cases]), labeller)
    assert sort_rows(result.collect()) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_empty_result(spark):
    pages = table(spark, [])
    assert extract_text(pages, fit_labeller(pages, layouts=20, epochs=1)).isEmpty()
