"""Extract the main content of web pages by classifying text blocks with a recurrent sequence labeller.

As in Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020), a page is
a sequence of leaf blocks, each encoded as a vector of its tag path and words. A bidirectional LSTM reads
the whole sequence, so a block's context matters as much as its content. The labeller has a few thousand
parameters and is trained on a bounded sample. Extraction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from wattledger.llm import lstm
from wattledger.llm.arrays import slice_batches
from wattledger.llm.blocks import ROLE_BITS, Block, extract_features, parse_blocks
from wattledger.llm.corpus import bounded_sample
from wattledger.llm.layouts import generate_random_page

SAMPLE_PAGES = 400
SAMPLE_PAGE_CHARS = 100_000
NUM_SYNTHETIC_LAYOUTS = 2_000
EPOCHS = 10

_BOILERPLATE_ROLES = sum(
    ROLE_BITS[role]
    for role in (
        "menu",
        "footer",
        "sidebar",
        "form",
        "notice",
        "advert",
        "comment",
        "hidden",
    )
)


def infer_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray | None:
    """Return a mask of the main content blocks based on `<article>` markup, or None if no block qualifies."""

    def is_main_content(block: Block) -> bool:
        path_roles = block.frame | block.part
        in_header = (
            path_roles & ROLE_BITS["header"] and not path_roles & ROLE_BITS["headline"]
        )
        is_boilerplate = (
            block.part & _BOILERPLATE_ROLES or path_roles & ROLE_BITS["comment"]
        )
        return (
            bool(path_roles & ROLE_BITS["article"])
            and not is_boilerplate
            and not in_header
        )

    labels = np.array([is_main_content(block) for block in blocks], bool)
    return labels if labels.any() else None


def fit_labeller(
    pages_df: DataFrame,
    max_pages: int = SAMPLE_PAGES,
    max_page_chars: int = SAMPLE_PAGE_CHARS,
    layouts: int = NUM_SYNTHETIC_LAYOUTS,
    epochs: int = EPOCHS,
) -> lstm.Weights:
    """Train the labeller on a sample of pages plus `layouts` synthetic pages generated from their words.

    The sample has at most `max_pages` pages of at most `max_page_chars` characters each. These limits
    apply to training only. Training is deterministic: the same pages always produce the same weights.
    """
    sample = bounded_sample(pages_df.select("page_id", "html"), max_pages, "page_id")
    sample = (
        sample.filter(length("html") <= max_page_chars)
        .limit(max_pages)
        .select("html")
        .collect()
    )
    parsed_pages = [parse_blocks(page) for page in sorted(row.html for row in sample)]
    examples = [
        (blocks, labels)
        for blocks in parsed_pages
        if (labels := infer_labels_from_markup(blocks)) is not None
    ]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ] or ["text"]
    rng = Random(0)
    examples += [generate_random_page(words, rng) for _ in range(layouts)]
    blocks, labels = zip(*examples, strict=True)
    return lstm.fit(extract_features(blocks), labels, epochs, np.random.default_rng(0))


def extract_text(
    pages_df: DataFrame, labeller: lstm.Weights | None = None
) -> DataFrame:
    """Extract the main content of each page, returning `page_id`, `url` and `text`.

    `text` holds the main content blocks in document order, separated by blank lines. HTML entities are
    decoded and whitespace within a block is collapsed. The text is empty if `html` is null, empty or has no
    main content. Long pages are not truncated, and malformed markup is parsed on a best-effort basis.

    Each input row produces one output row, including duplicates and rows with a null ID or URL. Other
    columns are ignored, and empty input produces an empty result.
    """
    pages_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), "html"
    )
    extract = partial(_extract_batches, labeller=labeller or fit_labeller(pages_df))
    return pages_df.mapInArrow(extract, "page_id long, url string, text string")


def _extract_batches(
    batches: Iterator[pa.RecordBatch], labeller: lstm.Weights
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = [parse_blocks(page or "") for page in batch["html"].to_pylist()]
        content_blocks = map(
            compress, pages, lstm.predict(labeller, extract_features(pages))
        )
        texts = pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in content_blocks],
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
