"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block as content or boilerplate from its word count and link density,
those of its two neighbours, and the surrounding markup. Extraction does not require a shuffle.
"""

from functools import partial
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.decision_tree import DecisionTree, fit_tree
from reelmark.llm.documents import sanitize_text
from reelmark.llm.html_blocks import FEATURES, describe_blocks
from reelmark.llm.workers import sliced_udf


def train_block_classifier(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_depth: int = 8,
    min_samples_leaf: int = 12,
) -> DecisionTree:
    """Fit a decision tree on at most ``max_pages`` rows of ``(html, main_text)``.

    A block is labelled as content if it matches a line of its page's ``main_text``. Rows with a
    null ``main_text`` are skipped. With no training data, the tree keeps every block.
    """
    pages = labelled_pages.where(F.isnotnull("main_text")).select(
        sanitize_text("html"), "main_text"
    )
    pages = pages.toDF("html", "main_text").orderBy(F.xxhash64("html", "main_text"))
    feature_rows, labels = [], []
    for page, target_text in pages.limit(max_pages).collect():
        texts, features = describe_blocks(page)
        target_lines = set(target_text.split("\n"))
        feature_rows += features
        labels += [text in target_lines for text in texts]
    return fit_tree(
        _to_feature_matrix(feature_rows),
        np.array(labels, bool),
        max_depth,
        min_samples_leaf,
    )


def main_text(page: Column | str, classifier: DecisionTree) -> Column:
    """Return all blocks of a page that are classified as content, one per line.

    Character references are decoded and whitespace within a block is collapsed. Returns an empty
    string if the page is null, empty or has no main text. Pages may have any length or nesting
    depth and may contain malformed markup. Rows are processed independently.
    """
    return sliced_udf(partial(_extract_batch, classifier), "string")(
        sanitize_text(page)
    )


def _extract_batch(classifier: DecisionTree, pages: pa.Array) -> pa.Array:
    texts, features = zip(*map(describe_blocks, pages.to_pylist()))
    predictions = iter(
        classifier.predict(
            _to_feature_matrix(list(chain.from_iterable(features)))
        ).tolist()
    )
    return pa.array(
        [
            "\n".join(compress(blocks, islice(predictions, len(blocks))))
            for blocks in texts
        ]
    )


def _to_feature_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array(rows, float).reshape(-1, len(FEATURES))
