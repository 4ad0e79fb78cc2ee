"""Extract the main text from web pages.

Gradient-boosted trees predict the log-odds that each DOM node contains main text. Classifying nodes
independently could keep a paragraph but drop the comment section that contains it, so the decoder
finds the most likely selection in which every selected node's parent is also selected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickhub.llm.boosting import BoostedTrees
from clickhub.llm.dom import DomForest
from clickhub.llm.page_examples import Example, generate_pages
from clickhub.llm.tables import Renamed
from clickhub.llm.words import map_texts


def train_extractor(
    examples: list[Example] | None = None, num_synthetic: int = 1200
) -> BoostedTrees:
    """Train on ``num_synthetic`` generated pages plus any ``(html, main blocks)`` examples."""
    examples = [*(examples or []), *generate_pages(num_synthetic)]
    forest = DomForest([html for html, _ in examples])
    targets = [set(blocks) for _, blocks in examples]
    is_main = np.array(
        [text in targets[page] for page, text in zip(forest.pages, forest.texts)], int
    )
    return BoostedTrees.fit(forest.features(), forest.subtree_sums(is_main) > 0)


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing each page's main content, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Returns every row, overwriting any existing ``text`` column.
    Null or empty pages, and pages with no main content, produce an empty string.
    """
    table = Renamed.of(pages, html_column)
    text = map_texts(
        lambda html: pa.array(predict_main_texts(html.to_pylist(), model)),
        "string",
        col("value"),
    )
    return table.restore(table.rows, text=text)


def predict_main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    forest = DomForest(pages)
    selected = np.flatnonzero(
        decode(forest, model.logits(forest.features())) & (forest.chars > 0)
    )
    blocks = [[] for _ in pages]
    for page, node in zip(forest.pages[selected].tolist(), selected.tolist()):
        blocks[page].append(forest.texts[node])
    return ["\n".join(page_blocks) for page_blocks in blocks]


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return a mask for the ancestor-closed set of nodes with the highest sum of logits."""
    gains = logits.copy()
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parents[level], np.maximum(gains[level], 0))
    selected = gains > 0
    for level in forest.levels:
        selected[level] &= selected[forest.parents[level]]
    return selected
