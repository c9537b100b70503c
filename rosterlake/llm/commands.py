"""CLI commands for the corpus operators. Each reads Parquet and writes to a new output directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rosterlake import storage
from rosterlake.cli import build_command_parser
from rosterlake.cli.options import OUTPUT, Command, option
from rosterlake.llm import (
    embedding_dedup,
    extraction,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    repeats,
    token_files,
    toxicity,
)
from rosterlake.llm.hnsw import GraphSettings
from rosterlake.llm.license_notices import load_common_notices
from rosterlake.llm.queries import TOXICITY_THRESHOLD
from rosterlake.llm.repeats import RepeatSearchSettings
from rosterlake.llm.signatures import SimilaritySettings

INPUT = option("--input", "Parquet table to read")
TOKENIZER = option("--tokenizer", "definition file for the tokenizers library")
END_ID = option("--end-id", "token that ends each document", type=int)
MIN_LENGTH = option(
    "--min-length",
    "bytes of a repeat",
    type=int,
    default=RepeatSearchSettings.min_length,
)


def _make_transform_command(
    transform: Callable[[DataFrame, Namespace], DataFrame],
) -> Command:
    """Build a command that applies ``transform`` to the input table and writes the result."""

    @wraps(transform)
    def command(spark: SparkSession, args: Namespace) -> str:
        # Fail fast: most operators run their jobs before the write would detect an existing output.
        if storage.exists(spark, args.output):
            raise FileExistsError(f"{args.output} already exists")
        output_df = storage.write_table(
            transform(spark.read.parquet(args.input), args), args.output
        )
        return f"{output_df.count()} rows in {args.output}"

    return INPUT(OUTPUT(command))


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument into a source and its weight."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


@_make_transform_command
@option(
    "--labelled",
    'table of html with data-main="1" marks, if not common layouts',
    default=None,
)
def extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace the html column of web pages with their extracted main text."""
    spark = pages.sparkSession
    train_df = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else extraction.generate_training_pages(spark)
    )
    text = extraction.extract_main_text(extraction.train_extractor(train_df))
    return pages.withColumn("text", text).drop("html")


@_make_transform_command
@option("--labels", "table of doc_id and toxic for some of the documents")
@option(
    "--threshold",
    "least score of a toxic document",
    type=float,
    default=TOXICITY_THRESHOLD,
)
def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a toxicity classifier and keep documents that score below the threshold."""
    model = toxicity.train_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return toxicity.drop_toxic(docs, model, args.threshold)


@_make_transform_command
@option("--templates", "table of license and text, if not common notices", default=None)
def scan_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licenses that documents declare."""
    spark = docs.sparkSession
    templates = (
        spark.read.parquet(args.templates)
        if args.templates
        else load_common_notices(spark)
    )
    return licenses.scan_licenses(docs, templates)


@_make_transform_command
@option(
    "--percent",
    "least Jaccard similarity of a link",
    type=int,
    default=SimilaritySettings.percent,
)
def drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return jaccard.drop_near_duplicates(docs, SimilaritySettings(percent=args.percent))


@_make_transform_command
@MIN_LENGTH
def list_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """List repeated passages with all their occurrences."""
    return repeats.repeat_groups(docs, RepeatSearchSettings(args.min_length))


@_make_transform_command
@MIN_LENGTH
def remove_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every occurrence of a repeated passage from the documents."""
    return repeats.remove_repeats(docs, RepeatSearchSettings(args.min_length))


@_make_transform_command
@option(
    "--weights",
    "other sources weigh 0",
    type=source_weight,
    nargs="+",
    metavar="SOURCE=N",
)
@option(
    "--share",
    "words of the mix per word of input",
    type=float,
    default=mixing.Mixture.share,
)
@option(
    "--max-epochs",
    "most uses of a document",
    type=int,
    default=mixing.Mixture.max_epochs,
)
def mix_sources(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample documents so that each source contributes its target share of words."""
    return mixing.mix_sources(
        docs, mixing.Mixture(dict(args.weights), args.share, args.max_epochs)
    )


@_make_transform_command
@TOKENIZER
@END_ID
@option(
    "--window", "tokens of a sequence", type=int, default=packing.PackingSettings.window
)
def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack documents into training sequences, padded with the end token."""
    chunks = packing.pack_documents(
        docs, args.tokenizer, args.end_id, packing.PackingSettings(args.window)
    )
    return packing.build_padded_sequences(chunks, args.end_id, args.window)


@INPUT
@OUTPUT
@TOKENIZER
@END_ID
def write_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write documents as token files that a trainer can memory-map, and show the manifest."""
    docs = spark.read.parquet(args.input)
    return token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


@_make_transform_command
@option("--threshold", "least cosine of a link", type=float)
def group_embeddings(rows: DataFrame, args: Namespace) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return embedding_dedup.group_similar_embeddings(rows, args.threshold)


@_make_transform_command
def index_embeddings(rows: DataFrame, args: Namespace) -> DataFrame:
    """Build an index for search-embeddings."""
    return neighbours.build_index(rows)


@_make_transform_command
@option("--index", "output of index-embeddings")
@option("--count", "neighbours of each query", type=int)
@option(
    "--beam",
    "wider finds more and costs more",
    type=int,
    default=GraphSettings.search_beam,
)
def search_embeddings(queries: DataFrame, args: Namespace) -> DataFrame:
    """Find the indexed vectors with the largest inner product for each input vector."""
    index = queries.sparkSession.read.parquet(args.index)
    return neighbours.search_index(index, queries, args.count, args.beam)


COMMANDS = (
    extract_text,
    drop_toxic,
    scan_licenses,
    drop_near_duplicates,
    list_repeats,
    remove_repeats,
    mix_sources,
    pack,
    write_tokens,
    group_embeddings,
    index_embeddings,
    search_embeddings,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all corpus commands."""
    return build_command_parser(
        "rosterlake.llm", "Turn a raw corpus into training data.", COMMANDS
    )
