"""Main text extraction (boilerplate removal) using a tree-structured CRF over a page's blocks."""

from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.llm import page_tree, tree_crf
from linefill.llm.documents import text_or_empty
from linefill.llm.page_features import featurize_nodes
from linefill.llm.page_layouts import generate_synthetic_pages
from linefill.llm.steps import hash_sample_filter, split_batches_by_bytes
from linefill.llm.tree_crf import TreeModel

# Page count and page size limits for the training sample, the only data collected to the driver.
SAMPLE_PAGES = 100
SAMPLE_PAGE_BYTES = 500_000
SYNTHETIC_PAGES = 4000
_BYTES_PER_BATCH = 1 << 20


def fit_extractor(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES, layouts: int = SYNTHETIC_PAGES
) -> TreeModel:
    """Train on a seeded sample of the distinct labelled pages in ``html``, plus ``layouts`` synthetic pages.

    A page is labelled if its elements have ``page_tree.LABEL_ATTRIBUTE``. Unlabelled and null pages are ignored.
    """
    small_pages = pages.select("html", F.xxhash64("html").alias("lot")).filter(
        F.octet_length("html") <= SAMPLE_PAGE_BYTES
    )
    labelled_df = small_pages.filter(
        F.col("html").contains(f"{page_tree.LABEL_ATTRIBUTE}=")
    )
    sample = []
    if labelled_count := labelled_df.select("lot").distinct().count():
        sampled_df = labelled_df.filter(
            hash_sample_filter(sample_size, F.lit(labelled_count))
        )
        sample = [
            row.html
            for row in sampled_df.distinct().orderBy("lot").limit(sample_size).collect()
        ]
    return train(sample + generate_synthetic_pages(layouts))


def train(labelled_pages: Sequence[str]) -> TreeModel:
    """Fit a tree CRF to the label attributes of the given HTML pages."""
    trees = map(
        page_tree.parse_html, Random(0).sample(labelled_pages, len(labelled_pages))
    )
    labelled_trees = (
        nodes for nodes in trees if any(node.label is not None for node in nodes)
    )
    if not (
        examples := [
            (featurize_nodes(nodes), page_tree.get_node_labels(nodes))
            for nodes in labelled_trees
        ]
    ):
        raise ValueError("There is no labelled page to learn from.")
    return tree_crf.fit(*zip(*examples))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the main text of each full page, removing surrounding and inline boilerplate, without a shuffle.

    Reads only ``page_id``, ``url`` and ``html``. Returns one row per input row with ``page_id``, ``url`` and ``text``.
    The text consists of the runs with a content probability above 0.5, in page order, with blocks separated by a space.
    Character references are decoded and consecutive Unicode whitespace is collapsed to one space.

    Null HTML and pages with no main text give an empty string. Malformed markup is parsed on a best-effort basis, in
    linear time and at any nesting depth. Null and duplicate ids and URLs pass through. Empty input gives empty output.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH):
            texts = pa.array(
                extract_main_text_batch(batch["text"].to_pylist(), model), pa.string()
            )
            yield batch.drop_columns("text").append_column("text", texts)

    input_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return input_df.mapInArrow(extract, input_df.schema)


def extract_main_text_batch(pages: Sequence[str], model: TreeModel) -> list[str]:
    """Return the main text of each HTML page in a batch."""
    trees = [page_tree.parse_html(html) for html in pages]
    is_content = iter(model.predict(list(map(featurize_nodes, trees))).tolist())
    return [page_tree.join_node_text(nodes, is_content) for nodes in trees]
