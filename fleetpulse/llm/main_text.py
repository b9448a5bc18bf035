"""Main text of web pages by boosted trees over the nodes of the page tree.

Every block element is judged by its tag and names, the density of text and links
below it, its depth and its share among its siblings. The judgements of a page are
then reconciled: no element is kept inside one that is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.boosted_trees import BoostedTrees, fit_trees
from fleetpulse.llm.page_layouts import MAIN, layout
from fleetpulse.llm.page_tree import Page, consistent_choice

LAYOUTS = 600
_PAGES = 256           # pages judged together


def learn_layouts(layouts: int = LAYOUTS) -> BoostedTrees:
    """Fit the trees: a node is wanted if it holds text of the article, itself or below."""
    x, y = [], []
    for seed in range(layouts):
        page = Page(layout(seed))
        wanted = np.zeros(len(page.parents))
        for node, text in page.runs:
            if text.startswith(MAIN):
                wanted[node] = 1
        for i in range(len(wanted) - 1, 0, -1):
            wanted[page.parents[i]] = max(wanted[page.parents[i]], wanted[i])
        x.append(page.features())
        y.append(wanted)
    return fit_trees(np.concatenate(x), np.concatenate(y))


def extract_text(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty if there is none."""
    pages = [Page(source or "") for source in sources]
    odds = model.log_odds(np.concatenate([page.features() for page in pages]))
    texts, at = [], 0
    for page in pages:
        own = odds[at:at + len(page.parents)]
        at += len(own)
        texts.append(page.text(consistent_choice(page.parents, own)))
    return texts


def main_texts(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. Blocks are
    joined by line ends, white space inside a block is one space. Null and empty pages,
    and pages without an article, give an empty text.
    """
    trees = model or learn_layouts()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _PAGES):
                batch = whole.slice(at, _PAGES)
                texts = extract_text(batch.column("html").to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")) \
        .mapInArrow(extract, "page_id long, url string, text string") \
        .withColumn("n_chars", F.char_length("text").cast("long"))
