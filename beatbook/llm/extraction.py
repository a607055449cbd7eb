"""Main text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

Each block is labelled as main text or boilerplate. Features come from its ancestors and its text, transitions capture
that adjacent blocks tend to share a label, and Viterbi decoding finds the best label sequence for the page.
"""

from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, xxhash64

from beatbook.llm import crf
from beatbook.llm.html_blocks import extract_leaf_blocks
from beatbook.llm.html_features import N_TRANSITION_TYPES, extract_block_features
from beatbook.llm.html_layouts import generate_labelled_page
from beatbook.llm.tasks import map_texts
from beatbook.operators.columns import filter_not_null
from beatbook.session import create_small_dataframe

N_SYNTHETIC_PAGES = 600
MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_PAGE_CHARS = 200_000


def generate_synthetic_pages(
    spark: SparkSession, count: int = N_SYNTHETIC_PAGES
) -> DataFrame:
    """Generate labelled pages (``html``, ``main_text``) in common layouts. Add your own pages for better results."""
    return create_small_dataframe(
        spark,
        [generate_labelled_page(seed) for seed in range(count)],
        "html string, main_text string",
    )


def train(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_chars: int = MAX_TRAINING_PAGE_CHARS,
) -> crf.LinearChainCRF:
    """Train a CRF on pages (``html``, ``main_text``). A block is positive if it matches a line of ``main_text``.

    Samples up to ``max_pages`` pages by hash from those no longer than ``max_page_chars``. Pages with a null in
    either column or no visible text are skipped. Raises if no pages remain.
    """
    valid_df = filter_not_null(labelled_df, "html", "main_text").filter(
        length("html") <= max_page_chars
    )
    sequences = []
    for html, target in (
        valid_df.select("html", "main_text")
        .orderBy(xxhash64("html", "main_text"))
        .take(max_pages)
    ):
        if blocks := extract_leaf_blocks(html):
            lines = {" ".join(line.split()) for line in target.split("\n")}
            sequences.append(
                crf.LabelledSequence(
                    *extract_block_features(blocks),
                    [int(block.text in lines) for block in blocks],
                )
            )
    return crf.train(sequences, N_TRANSITION_TYPES)


def main_text(model: crf.LinearChainCRF, html: str) -> str:
    """Return the blocks that the model classifies as main text, one per line."""
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text
        for block in compress(blocks, model.viterbi(*extract_block_features(blocks)))
    )


def with_main_text(pages: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Add ``text``, the main text extracted from ``html``, and ``n_chars``, its length in code points.

    Long or malformed pages are processed in full. Character references are decoded, and whitespace within a block
    is collapsed. Null or empty pages and pages without main text produce an empty string. A block with tied label
    scores is dropped. Duplicate rows are preserved, no other column is read, and empty input returns an empty
    DataFrame.
    """
    extracted_df = pages.withColumn(
        "text", map_texts(partial(main_text, model), "string", "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
