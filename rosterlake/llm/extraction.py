"""Extract the main text of web pages with a conditional random field over their leaf blocks.

The model has a few dozen weights and is fitted on a bounded sample of labelled pages. Extraction is
one pass over the pages without a shuffle.
"""

from collections.abc import Iterator
from itertools import batched, compress, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from rosterlake.llm import crf
from rosterlake.llm.page_blocks import FEATURES, extract_leaf_blocks
from rosterlake.llm.page_layouts import labelled_page

_BLOCKS_PER_CHAIN = 256
_PAGES_PER_BATCH = 64
_CHAIN_SCHEMA = pa.schema({name: pa.list_(pa.int64()) for name in crf.Chain._fields})


def generate_training_pages(spark: SparkSession, num_pages: int = 1000) -> DataFrame:
    """Generate labelled ``html`` pages in common layouts for :func:`train_extractor`."""

    @arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(labelled_page, seeds.to_pylist()), pa.string())

    return spark.range(num_pages).select(generate_html("id").alias("html"))


def train_extractor(labelled_pages: DataFrame, max_chains: int = 2000) -> crf.Model:
    """Fit a CRF on pages whose ``html`` marks main-text elements with ``data-main="1"``.

    A nested ``data-main="0"`` excludes that element. Pages are split into chains of at most 256
    blocks, and up to ``max_chains`` are sampled by hash and collected to the driver for training.
    If there are no training blocks, the model extracts no main text.
    """
    schema = ", ".join(f"{name} array<long>" for name in _CHAIN_SCHEMA.names)
    chains = labelled_pages.select("html").mapInArrow(_build_chain_batches, schema)
    sample = chains.orderBy(xxhash64(*_CHAIN_SCHEMA.names)).limit(max_chains)
    return crf.fit([crf.Chain(*row) for row in sample.collect()], len(FEATURES))


def extract_main_text(model: crf.Model, html: Column | str = "html") -> Column:
    """Return a column of each page's main-text blocks, as labelled by Viterbi, joined by single spaces.

    Null pages and pages without main text produce an empty string, never null. The result depends
    only on the page, so duplicate rows and other columns do not affect it.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        starts = range(0, len(pages), _PAGES_PER_BATCH)
        texts = (
            extract_texts(pages.slice(start, _PAGES_PER_BATCH).to_pylist(), model)
            for start in starts
        )
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return extract(html)


def extract_texts(pages: list[str | None], model: crf.Model) -> list[str]:
    """Extract the main text of each page in a small batch."""
    parsed_pages = [extract_leaf_blocks(page or "") for page in pages]
    features = [block.features for blocks in parsed_pages for block in blocks]
    scores = iter(crf.score_items(model, features).tolist())
    texts = []
    for blocks in parsed_pages:
        transition_kinds = [block.continues for block in blocks]
        labels = crf.viterbi(model, list(islice(scores, len(blocks))), transition_kinds)
        texts.append(" ".join(block.text for block in compress(blocks, labels)))
    return texts


def _build_chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = [
            {
                "features": [block.features for block in blocks],
                "kinds": [int(block.continues) for block in blocks],
                "labels": [int(block.is_labelled_main) for block in blocks],
            }
            for page in batch["html"]
            for blocks in batched(
                extract_leaf_blocks(page.as_py() or ""), _BLOCKS_PER_CHAIN
            )
        ]
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)
