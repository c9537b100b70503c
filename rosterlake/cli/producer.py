"""Commands that generate, validate and publish JSON Lines files."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import (
    JSONL_INPUT,
    LOG,
    OUTPUT,
    OPTIONAL_OUTPUT,
    TOPIC,
    option,
    save_if_requested,
)
from rosterlake.producer.generate import generate_files
from rosterlake.producer.publish import publish_lines
from rosterlake.producer.validate import validate_lines
from rosterlake.producer.vocabulary import load_default_cities, load_default_words
from rosterlake.schemas import CITY_SCHEMA, WORD_SCHEMA
from rosterlake.sources.datasets import read_parquet_with_schema
from rosterlake.sources.lines import read_lines
from rosterlake.sources.log import open_log


@option("--count", "number of records", type=int)
@option("--seed", "the same seed gives the same records", type=int, default=0)
@OUTPUT
@option(
    "--cities",
    "Parquet table of city, state and country, or a built-in list",
    default=None,
)
@option(
    "--words",
    "Parquet table of word, word_kind and country, or a built-in list",
    default=None,
)
@option("--today", "day on which the ages hold", type=date.fromisoformat, default=None)
@option("--records-per-file", "0 for one file per task", type=int, default=0)
def generate(spark: SparkSession, args: Namespace) -> str:
    """Generate synthetic users as JSON Lines, overwriting any existing output."""
    cities = load_default_cities(spark)
    words = load_default_words(spark)
    if args.cities:
        cities = read_parquet_with_schema(spark, CITY_SCHEMA, args.cities)
    if args.words:
        words = read_parquet_with_schema(spark, WORD_SCHEMA, args.words)
    today = args.today or date.today()
    return generate_files(
        args.count, args.seed, args.output, cities, words, today, args.records_per_file
    )


@JSONL_INPUT
@OPTIONAL_OUTPUT
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count invalid lines per file and show where publishing would stop."""
    return save_if_requested(validate_lines(read_lines(spark, args.input)), args)


@JSONL_INPUT
@LOG
@TOPIC
@OPTIONAL_OUTPUT
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each file to a log up to its first invalid line, and list files that stopped early."""
    log = open_log(spark, args.log, args.topic)
    report = publish_lines(read_lines(spark, args.input), log, args.output)
    print(
        f"{report.messages_sent} messages sent, {report.stopped_files.count()} files stopped"
    )
    return report.stopped_files


COMMANDS = (generate, validate, publish)
